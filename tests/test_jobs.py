"""Jobs on a small landing folder: gates, publishing, archiving, streams and restarts.

Every landed record here is made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from requestflow.plans import runs
from requestflow.schema import RAW_COLUMNS
from requestflow.streaming.ingest import check_landed_files
from .fixtures import record


def write_file(folder: str, name: str, records: list[tuple], mtime: float | None = None) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        for r in records:
            f.write(json.dumps({k: v for k, v in zip(RAW_COLUMNS, r) if v is not None}) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def fresh() -> str:
    return tempfile.mkdtemp(prefix="requestflow-job-")


BACKFILL = [record("A", "Pothole", "Open", "01-10T09:00", "01-10T09:00", street="bf-A"),
            record("A", "Pothole", "Open", "01-10T09:00", "01-10T09:00", street="bf-A"),
            record("B", "Light", "Open", "01-11T09:00", "01-11T09:00", street="bf-B"),
            record(None, "Light", "Open", "01-11T10:00", "01-11T10:00", street="bf-null")]
DAY1 = [record("A", "Pothole", "Completed", "01-10T09:00", "01-12T09:00", "01-12T09:00", street="d1-A"),
        record("C", "Graffiti", "Open", "01-12T11:00", "01-12T11:00", street="d1-C"),
        record(None, "Graffiti", "Open", "01-12T12:00", "01-12T12:00", street="d1-null")]
DAY2 = [record("A", "Pothole", "Open", "01-10T09:00", "01-11T08:00", street="d2-A-stale"),
        record("B", "Light", "Completed", "01-11T09:00", "01-13T09:00", "01-13T09:00", street="d2-B")]


def landing_with_files(base: str) -> str:
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    now = time.time()
    write_file(landing, "requests_backfill_2024-01-13.json", BACKFILL, now - 300)
    write_file(landing, "requests_daily_2024-01-12.json", DAY1, now - 200)
    write_file(landing, "requests_daily_2024-01-13.json", DAY2, now - 100)
    write_file(landing, "requests_daily_2024-01-14.json.tmp", [], now - 50)
    write_file(landing, "notes.txt", [], now - 40)
    return landing


def streets(df):
    return sorted(r.street_address for r in df.collect())


def test_file_check_stream(spark):
    base = fresh()
    landing = landing_with_files(base)
    ckpt = os.path.join(base, "ckpt")
    out = os.path.join(base, "checks")
    checks = check_landed_files(spark, landing, out, ckpt)
    got = {(r.landed_file, r.check_name): (r.failing_rows, r.passed) for r in checks.collect()}
    assert len(got) == 12
    assert got[("requests_backfill_2024-01-13.json", "duplicate_sr_number")] == (2, False)
    assert got[("requests_daily_2024-01-13.json", "duplicate_sr_number")] == (0, True)
    # Restarting consumes nothing new and repeats nothing.
    again = check_landed_files(spark, landing, out, ckpt)
    assert again.count() == 12
    assert checks.where(F.col("landed_file").contains("tmp")).count() == 0
