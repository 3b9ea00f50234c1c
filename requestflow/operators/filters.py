"""Row filters over raw and clean requests.

Filters on raw text add a text pre-filter that Parquet can evaluate against
row-group statistics; the exact test on the parsed value follows, so results
never depend on the pre-filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.functions.days import as_datetime, in_day, text_in_day, ts_literal
from requestflow.functions.parsing import parse_timestamp
from requestflow.schema import (
    CLOSED,
    CREATED,
    DAILY_PREFIX,
    LANDED_FILE,
    LANDING_SUFFIX,
    UNKNOWN,
    VERSION,
)


def lookback_filter(raw: DataFrame, as_of, days: int = 90, column: str = CREATED) -> DataFrame:
    """Rows created at or after ``as_of - days``, to the millisecond; no upper bound.

    Rows whose creation time is missing or does not parse are dropped.
    """
    cutoff = as_datetime(as_of) - dt.timedelta(days=days)
    text = F.col(column)
    return raw.where(
        (text >= F.lit(cutoff.date().isoformat()))
        & (parse_timestamp(text) >= ts_literal(cutoff))
    )


def changed_on_day(raw: DataFrame, day, created: str = CREATED, modified: str = VERSION) -> DataFrame:
    """Raw rows created or last modified on ``day`` (each row at most once)."""
    pre = text_in_day(created, day) | text_in_day(modified, day)
    exact = in_day(parse_timestamp(created), day) | in_day(parse_timestamp(modified), day)
    return raw.where(pre & F.coalesce(exact, F.lit(False)))


def created_on_day(clean: DataFrame, day) -> DataFrame:
    """Clean rows created on ``day``."""
    return clean.where(in_day(CREATED, day))


def updated_on_day(clean: DataFrame, day) -> DataFrame:
    """Clean rows last modified on ``day`` but not created on it."""
    created = F.coalesce(in_day(CREATED, day), F.lit(False))
    return clean.where(in_day(VERSION, day) & ~created)


def closed_only(clean: DataFrame) -> DataFrame:
    return clean.where(F.col(CLOSED).isNotNull())


def exclude_unknown(clean: DataFrame, column: str) -> DataFrame:
    return clean.where(F.col(column) != F.lit(UNKNOWN))


def geo_points(clean: DataFrame) -> DataFrame:
    """Map points: every located request's type, ward, coordinates and status."""
    return clean.where(~F.col("is_missing_location")).select(
        "sr_type", "ward", "latitude", "longitude", "status"
    )


def is_daily_file(name_col="file_name", prefix: str = DAILY_PREFIX, suffix: str = LANDING_SUFFIX):
    """Name test of the daily landing pattern ``requests_daily_*.json``, case as written."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    return c.startswith(prefix) & c.endswith(suffix)


def daily_rows(feed: DataFrame, landed_file: str = LANDED_FILE) -> DataFrame:
    """Feed rows that arrived in daily landing files."""
    return feed.where(is_daily_file(landed_file))
