"""Filters and landing steps on a few hand-written rows with stated results."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql.types import StringType, StructField, StructType
from requestflow.operators.filters import changed_on_day, lookback_filter


def keys(df) -> list[str]:
    return sorted(r.sr_number for r in df.collect())


def test_lookback_starts_at_the_exact_moment(spark):
    rows = [("before", "2024-01-01T07:59:59.999"), ("at", "2024-01-01T08:00:00.000"), ("later", "2024-06-01T00:00:00.000"),
            ("bare", "2024-02-01"), ("text", "soon"), ("none", None)]
    raw = spark.createDataFrame(rows, "sr_number string, created_date string")
    assert keys(lookback_filter(raw, "2024-03-31T08:00:00", 90)) == ["at", "later"]


def test_changed_on_day_takes_created_and_modified_rows_once(spark):
    day, other = "2024-04-15T{}", "2024-04-14T10:00:00.000"
    rows = [("both", day.format("00:00:00.000"), day.format("23:59:59.999")), ("created", day.format("09:00:00.000"), None),
            ("modified", other, day.format("09:00:00.000")), ("neither", other, "2024-04-16T00:00:00.000"), ("none", None, None)]
    raw = spark.createDataFrame(rows, "sr_number string, created_date string, last_modified_date string")
    assert keys(changed_on_day(raw, "2024-04-15")) == ["both", "created", "modified"]
