"""Physical plans: top-1 windows limit before the shuffle, filters reach the scan, no Python UDFs."""

from __future__ import annotations

import pytest

from requestflow import queries as q


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_latest_per_key_limits_each_side_of_the_shuffle(spark, sf001):
    plan = executed(q.latest_per_key_rows(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_day_filter_reaches_the_parquet_scan(spark, sf001):
    plan = formatted(q.changed_on_day_rows(spark, sf001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(created_date,2024-04-15)" in plan


@pytest.mark.parametrize(
    "name",
    [
     "cast_timestamps"],
)
def test_no_python_in_the_plan(spark, sf001, name):
    fn = getattr(q, name)
    plan = executed(fn(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
