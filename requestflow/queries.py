"""Ready-made queries over a folder of the service-request tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``request_feed.parquet`` (landed records, one row per record per landed
file), ``api_pages.parquet`` (raw API responses, one row per page) and
``landing_files.parquet`` (the landing folder's listing), and returns a
DataFrame.  Some also read ``request_corrections.parquet`` (records of later
daily files) or ``api_responses.parquet`` (every try of every API page).  Day-based queries take their day as a keyword with a default.

Queries about "the clean table" compute it as the state the daily pipeline
reaches: the backfill seeds the raw table, every daily file is applied in
landing order (newest row per key, upserted, the later file winning), and
the clean step keeps each key's latest row with a valid creation time.
``current_rows`` gets that state in one top-1-per-key pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from requestflow.operators.areas import recovered_areas as recovered_areas_of
from requestflow.operators.changes import clean_changes as changes_of
from requestflow.operators.clean import clean_from_current, clean_projection, require_fields
from requestflow.operators.dedup import current_rows, latest_per_key
from requestflow.operators.filters import (
    changed_on_day,
    created_on_day,
    geo_points as geo_points_of,
    lookback_filter as lookback_of,
    updated_on_day,
)
from requestflow.operators.history import reporting_history as reporting_history_of, request_history as request_history_of
from requestflow.operators.incidents import PARENT, duplicate_incidents as incidents_of
from requestflow.operators.value_maps import category_spellings as spellings_of, coordinate_map, fill_map, timestamp_map
from requestflow.plans import pipeline
from requestflow.schema import BACKFILL_PREFIX, LANDED_FILE, LANDING_SUFFIX, RAW_COLUMNS
from requestflow.session import run_dir, stored

REPORT_DAY = "2024-04-15"
LOOKBACK_AS_OF = "2024-03-31T08:00:00"
LOOKBACK_DAYS = 90
ARCHIVE_AS_OF = "2024-04-16T08:30:00"
UPSERT_FILE = "requests_daily_2024-04-15.json"
HISTORY_FIRST_DAY = "2024-03-31"
HISTORY_LAST_DAY = "2024-04-29"
BACKLOG_AS_OF = "2024-04-30T08:00:00"
BACKFILL_FILE, BACKFILL_SPAN = "requests_backfill_2024-03-31.json", ("2024-01-01T08:00:00", "2024-03-31T08:00:00")

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/request_feed.parquet")


def corrected_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed records and those of the later files that correct them."""
    return spark.read.parquet(f"{data_dir}/request_feed.parquet", f"{data_dir}/request_corrections.parquet")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/api_responses.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/api_pages.parquet")


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/landing_files.parquet")


def _is_backfill(c: str = LANDED_FILE):
    return F.col(c).startswith(BACKFILL_PREFIX) & F.col(c).endswith(LANDING_SUFFIX)


def backfill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed(spark, data_dir).where(_is_backfill()).select(*RAW_COLUMNS)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table the pipeline reaches after every landed file."""
    return clean_from_current(current_rows(feed(spark, data_dir)))


# ------------------------------------------------------ scans and filters


def _report(rows: DataFrame, label: str, what: str) -> None:
    """Write ``rows`` to a table of their own; if there are any, log how many and where."""
    spark = rows.sparkSession
    path = run_dir(spark, label)
    rows.write.parquet(path)
    n = spark.read.schema(rows.schema).parquet(path).count()
    if n:
        log.warning("%s %s, listed in %s", n, what, path)


def lookback_filter(spark: SparkSession, data_dir: str, as_of=LOOKBACK_AS_OF, days=LOOKBACK_DAYS) -> DataFrame:
    return lookback_of(feed(spark, data_dir), as_of, days)


def changed_on_day_rows(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    return changed_on_day(feed(spark, data_dir), day)


def created_on_day_rows(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    return created_on_day(clean_table(spark, data_dir), day)


def updated_on_day_rows(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    return updated_on_day(clean_table(spark, data_dir), day)


# ------------------------------------------------------------- cleaning


def clean_projection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_projection(feed(spark, data_dir))


def require_fields_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per key over all landed rows (file order ignored), typed, keyed rows only."""
    return require_fields(clean_projection(latest_per_key(feed(spark, data_dir))))


def latest_per_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(feed(spark, data_dir))


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timestamp_map(feed(spark, data_dir))


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinate_map(feed(spark, data_dir))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_map(feed(spark, data_dir))


# ------------------------------------------------------------ reporting


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_points_of(clean_table(spark, data_dir))


def reporting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped reporting tables after every load, corrections included."""
    return reporting_history_of(corrected_feed(spark, data_dir))


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every request, corrections included."""
    return request_history_of(corrected_feed(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spellings_of(clean_table(spark, data_dir))


def recovered_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovered_areas_of(clean_table(spark, data_dir))


def duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per incident, after the corrections."""
    current = current_rows(corrected_feed(spark, data_dir))
    return incidents_of(require_fields(clean_projection(current, keep=(PARENT,))))


# --------------------------------------------------------------- report


# -------------------------------------------------------------- quality


def clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every daily file, corrections included, changed in the clean table."""
    return changes_of(corrected_feed(spark, data_dir))


# ---------------------------------------------------------------- merge


def _one_file(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    return feed(spark, data_dir).where(F.col(LANDED_FILE) == file_name).select(*RAW_COLUMNS)


# ----------------------------------------------------------------- jobs
