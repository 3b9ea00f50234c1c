"""Column names and schemas of the service-request tables.

A service request is keyed by ``sr_number`` and versioned by
``last_modified_date``.  Three shapes appear throughout the library:

* the *raw record*: the 22 fields a request carries as the source sends it,
  text wherever the clean step later parses or fills a value;
* the *feed row*: a raw record plus the landing file it arrived in;
* the *clean row*: the 21 typed and filled columns of the clean table.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "sr_number"
VERSION = "last_modified_date"
CREATED = "created_date"
CLOSED = "closed_date"
LANDED_FILE = "landed_file"
LANDED_AT = "landed_at"

# Sentinel written in place of a missing area code.
UNKNOWN = "Unknown"

# Area-code columns that are rendered as text, null becoming UNKNOWN.
AREA_COLUMNS = ("zip_code", "ward", "community_area", "police_district")
TIME_COLUMNS = ("created_date", "last_modified_date", "closed_date")
COORDINATE_COLUMNS = ("latitude", "longitude")

LOCATION_TYPE = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("sr_number", T.StringType()),
        T.StructField("sr_type", T.StringType()),
        T.StructField("sr_short_code", T.StringType()),
        T.StructField("owner_department", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("created_date", T.StringType()),
        T.StructField("last_modified_date", T.StringType()),
        T.StructField("closed_date", T.StringType()),
        T.StructField("street_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("community_area", T.StringType()),
        T.StructField("police_district", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("location", LOCATION_TYPE),
        T.StructField("duplicate", T.BooleanType()),
        T.StructField("legacy_record", T.BooleanType()),
        T.StructField("parent_sr_number", T.StringType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

FEED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField(LANDED_FILE, T.StringType()),
        T.StructField(LANDED_AT, T.TimestampNTZType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("sr_number", T.StringType()),
        T.StructField("sr_type", T.StringType()),
        T.StructField("sr_short_code", T.StringType()),
        T.StructField("owner_department", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
        T.StructField("closed_date", T.TimestampNTZType()),
        T.StructField("street_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("community_area", T.StringType()),
        T.StructField("police_district", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("is_missing_location", T.BooleanType()),
        T.StructField("duplicate", T.BooleanType()),
        T.StructField("legacy_record", T.BooleanType()),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# Landing-file naming: daily extracts and the one-off backfill.
DAILY_PREFIX = "requests_daily_"
BACKFILL_PREFIX = "requests_backfill_"
LANDING_SUFFIX = ".json"
DAILY_GLOB = DAILY_PREFIX + "*" + LANDING_SUFFIX
LANDED_GLOB = "requests_*" + LANDING_SUFFIX

# Daily report: section names, total labels and the rank colours (darkest
# first; ranks past the last colour reuse it).
SECTION_TOTALS = "totals"
SECTION_TYPES = "top_types"
SECTION_WARDS = "top_wards"
NEW_LABEL = "New Requests"
UPDATED_LABEL = "Updated Requests"
RANK_COLORS = ("#1f4e63", "#2c6e91", "#4a8ba8", "#6ba3bd", "#8fbdd1")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("date_label", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("bar_pct", T.IntegerType()),
        T.StructField("color", T.StringType()),
    ]
)

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failing_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
