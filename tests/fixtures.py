"""Small hand-built request rows for tests.

Rows ``t*`` are an existing raw table and ``b*`` an incoming batch, all in
January 2024; columns not given are null.  Every record here is made up for
the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from requestflow.schema import RAW_COLUMNS, RAW_SCHEMA


def ts(s: str | None) -> str | None:
    """``01-14T10:00`` -> ``2024-01-14T10:00:00.000`` (raw text format)."""
    if s is None:
        return None
    date, time = s.split("T")
    if len(time) == 5:
        time += ":00.000"
    return f"2024-{date}T{time}"


# id, sr_number, sr_type, status, created, modified, closed, ward, lat, lon
EDGE_ROWS = [
    ("t1", "A", "Pothole", "Open", "01-14T10:00", "01-14T10:00", None, "1", "41.9", "-87.6"),
    ("t2", "B", "Pothole", "Completed", "01-10T09:00", "01-15T12:00", "01-15T12:00", "2", "41.8", "-87.7"),
    ("t3", None, "Graffiti", "Open", "01-12T08:00", "01-12T08:00", None, "1", "41.9", "-87.6"),
    ("t4", "C", "Graffiti", "Open", "01-13T08:00", "01-13T08:00", None, "3", "41.7", "-87.5"),
    ("t5", "G", "Light", "Canceled", "01-11T07:00", "01-11T07:00", None, "2", "41.6", "-87.6"),
    ("b1", "A", "Pothole", "Open", "01-14T10:00", "01-15T08:00", None, "1", "41.9", "-87.6"),
    ("b2", "A", "Pothole", "Completed", "01-14T10:00", "01-15T09:00", "01-15T09:00", "1", "41.9", "-87.6"),
    ("b3", "B", "Pothole", "Open", "01-10T09:00", "01-11T09:00", None, "2", "41.8", "-87.7"),
    ("b4", "C", "Graffiti", "Open", None, "01-15T11:00", None, "3", "41.7", "-87.5"),
    ("b5", "D", "Graffiti", "Completed", "01-15T00:00", "01-15T23:59:59.999", "01-15T23:59:59.999", None, None, "-87.6"),
    ("b6", "E", "Light", "Open", "01-15T23:59:59.999", None, None, "1", "41.9", None),
    ("b7", "F", "Light", "Open", "01-16T00:00", "01-16T00:00", None, "2", "41.8", "-87.7"),
    ("b8", None, "Pothole", "Open", "01-15T01:00", "01-15T01:00", None, "1", "41.9", "-87.6"),
    ("b9", None, "Pothole", "Open", "01-15T02:00", "01-15T02:00", None, "1", "41.9", "-87.6"),
]


def record(sr_number=None, sr_type=None, status=None, created=None, modified=None, closed=None,
           ward=None, lat=None, lon=None, street=None, **extra) -> tuple:
    """A raw record tuple in ``RAW_COLUMNS`` order; ``street`` carries a row id."""
    values = dict.fromkeys(RAW_COLUMNS)
    values.update(
        sr_number=sr_number,
        sr_type=sr_type,
        status=status,
        created_date=ts(created),
        last_modified_date=ts(modified),
        closed_date=ts(closed),
        ward=ward,
        latitude=lat,
        longitude=lon,
        street_address=street,
    )
    values.update(extra)
    return tuple(values[c] for c in RAW_COLUMNS)


def edge_frames(spark: SparkSession):
    """(target, batch) DataFrames of the edge fixture; street_address holds the row id."""
    target, batch = [], []
    for rid, key, typ, status, created, modified, closed, ward, lat, lon in EDGE_ROWS:
        row = record(key, typ, status, created, modified, closed, ward, lat, lon, street=rid)
        (target if rid.startswith("t") else batch).append(row)
    return spark.createDataFrame(target, RAW_SCHEMA), spark.createDataFrame(batch, RAW_SCHEMA)


def ids(df) -> list[str]:
    return sorted(r["street_address"] for r in df.select("street_address").collect())
