"""How raw values map to clean values, one row per distinct raw value.

These audit the clean step's parsing and filling over a whole feed: every
distinct raw text of a group of columns next to what the clean table makes
of it.  Each is a distinct aggregate (partial on the map side), so a value
repeated across the table is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestflow.functions.parsing import fill_unknown, parse_double, parse_timestamp
from requestflow.schema import AREA_COLUMNS, COORDINATE_COLUMNS, TIME_COLUMNS


def _distinct_texts(feed: DataFrame, columns) -> DataFrame:
    stacked = feed.select(F.explode(F.array(*[F.col(c).cast("string") for c in columns])).alias("raw_text"))
    return stacked.where(F.col("raw_text").isNotNull()).distinct()


def timestamp_map(feed: DataFrame, columns=TIME_COLUMNS) -> DataFrame:
    """Every distinct non-null time text next to the timestamp it stands for, or null."""
    return _distinct_texts(feed, columns).select("raw_text", parse_timestamp("raw_text", dates=True).alias("parsed"))


def coordinate_map(feed: DataFrame, columns=COORDINATE_COLUMNS) -> DataFrame:
    """Every distinct non-null coordinate text next to its double, or null."""
    return _distinct_texts(feed, columns).select("raw_text", parse_double("raw_text").alias("parsed"))


def fill_map(feed: DataFrame, columns=AREA_COLUMNS) -> DataFrame:
    """Per area-code column, every distinct raw value (null included) and its filled text."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")) for c in columns]
    )
    stacked = feed.select(F.inline(pairs)).distinct()
    return stacked.select("column_name", "raw_value", fill_unknown("raw_value").alias("filled"))


CATEGORY_COLUMNS = ("sr_type", "status", "owner_department", "origin", "city")


def category_spellings(clean: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Every spelling of a category next to its standard one: column_name, spelling, standard, request_count.

    Spellings are of one category if they differ only in case and in white
    space around them.  The commonest is the standard; of equally common
    ones, the smallest.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
    counted = clean.select(F.inline(pairs)).where(F.col("spelling").isNotNull()).groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("request_count"))
    category = F.lower(F.regexp_replace("spelling", r"(?U)^\s+|\s+$", ""))
    commonest = Window.partitionBy("column_name", category).orderBy(F.desc("request_count"), "spelling")
    return counted.select("column_name", "spelling", F.first("spelling").over(commonest).alias("standard"), "request_count")
