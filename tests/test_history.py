"""Histories, gaps, field types and sketches on small rows.

Every landed record and page here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from requestflow.operators.history import reporting_history, request_history
from requestflow.operators.value_maps import category_spellings
from requestflow.schema import FEED_SCHEMA

from .fixtures import record

SEED, DAY1, DAY2 = "requests_backfill_2024-01-10.json", "requests_daily_2024-01-11.json", "requests_daily_2024-01-12.json"


def landed(spark, rows):
    """(file, day it landed, record) as feed rows."""
    return spark.createDataFrame([(*r, name, dt.datetime(2024, 1, day)) for name, day, r in rows], FEED_SCHEMA)


def test_late_files_fall_into_place(spark):
    feed = landed(spark, [
        (DAY2, 12, record("A", status="Completed", created="01-10T09:00", modified="01-12T09:00")),
        (DAY2, 12, record("A", status="Completed", created="01-10T09:00", modified="01-12T10:00")),
        (DAY1, 14, record("A", status="Open", created="01-10T09:00", modified="01-11T09:00")),
        (SEED, 10, record("A", status="New", created="01-10T09:00")),
        (DAY1, 14, record(None, status="Open", created="01-10T09:00")),
    ])
    got = [(r.version, r.status, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in request_history(feed).orderBy("version").collect()]
    assert got == [(1, "New", None, 11, False), (2, "Open", 11, 12, False), (3, "Completed", 12, None, True)]
    assert request_history(feed.limit(0)).count() == 0


def test_spellings_share_the_commonest(spark):
    values = ["Pothole", "Pothole", "POTHOLE ", " pothole\t", "É", "é", None, "Pot hole"]
    rows = spark.createDataFrame([(v,) for v in values], "city string")
    got = {r.spelling: (r.standard, r.request_count) for r in category_spellings(rows, ["city"]).collect()}
    assert got == {"Pothole": ("Pothole", 2), "POTHOLE ": ("Pothole", 1), " pothole\t": ("Pothole", 1), "É": ("É", 1), "é": ("É", 1), "Pot hole": ("Pot hole", 1)}


def test_figures_carry_only_the_columns_that_they_need(spark):
    from requestflow.operators.history import group_changes
    from requestflow.schema import FEED_SCHEMA

    plan = group_changes(spark.createDataFrame([], FEED_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "lag(" in line]
    assert windows and not any("street_address" in line for line in plan.splitlines() if "named_struct" in line or "struct(" in line)
