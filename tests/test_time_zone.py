"""Results do not depend on the session time zone: all times are wall-clock."""

from __future__ import annotations

import pytest

from requestflow import queries as q
from requestflow.queries_sql import ORACLE_SQL

from .conftest import duck, duck_rows, spark_rows


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "name,fn",
    [("lookback_filter", q.lookback_filter),
     ("changed_on_day", q.changed_on_day_rows)],
)
def test_results_ignore_the_session_time_zone(other_zone, sf001, name, fn):
    assert spark_rows(fn(other_zone, sf001)) == duck_rows(duck(sf001), ORACLE_SQL[name])
