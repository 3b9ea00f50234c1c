"""Every query with expected-result SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from requestflow import queries as q
from requestflow.queries_sql import ORACLE_SQL

from .conftest import duck, duck_rows, spark_rows

QUERY_OF = {
    "latest_per_key": q.latest_per_key_rows,
    "clean_projection": q.clean_projection_rows,
    "require_fields": q.require_fields_rows,
    "geo_points": q.geo_points,
    "created_on_day": q.created_on_day_rows,
    "updated_on_day": q.updated_on_day_rows,
    "lookback_filter": q.lookback_filter,
    "changed_on_day": q.changed_on_day_rows,
    "cast_timestamps": q.cast_timestamps,
    "cast_coordinates": q.cast_coordinates,
    "fill_unknown": q.fill_unknown,
    "clean_changes": q.clean_changes,
    "duplicate_incidents": q.duplicate_incidents,
    "category_spellings": q.category_spellings,
    "request_history": q.request_history,
    "reporting_history": q.reporting_history,
    "recovered_areas": q.recovered_areas,
}


@pytest.mark.parametrize("name", sorted(QUERY_OF))
def test_matches_expected_sql(spark, sf001, name):
    con = duck(sf001)
    got = q_rows = spark_rows(QUERY_OF[name](spark, sf001))
    want = duck_rows(con, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert q_rows == want


# Queries whose result does not depend on which of several rows tied on the
# greatest version is kept; on the odd tables those ties do occur.
TIE_FREE = [
    
    "cast_timestamps", "cast_coordinates", "fill_unknown", "lookback_filter", "changed_on_day",
    "clean_projection",
    
]


@pytest.mark.parametrize("name", TIE_FREE)
def test_matches_expected_sql_on_the_odd_tables(spark, odd_dir, name):
    assert spark_rows(QUERY_OF[name](spark, odd_dir)) == duck_rows(duck(odd_dir), ORACLE_SQL[name])
