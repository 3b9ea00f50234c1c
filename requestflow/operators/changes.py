"""What each load changed in the clean table.

Applying a file gives each of its keys the newest row that it holds there,
whatever the table held before.  So the clean row before a load is the one
of the last earlier file that holds the key, and every change is found by one
``lag`` over a key's files, without rebuilding a table per load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.operators.clean import clean_projection
from requestflow.operators.dedup import last_tie_breakers, top_per_key
from requestflow.operators.filters import is_daily_file
from requestflow.schema import BACKFILL_PREFIX, CLEAN_COLUMNS, CREATED, KEY, LANDED_AT, LANDED_FILE, LANDING_SUFFIX, VERSION

AUDITED = ("sr_type", "ward", "status", "created_date", "last_modified_date", "closed_date", "latitude", "longitude")


def is_backfill_file() -> Column:
    return F.col(LANDED_FILE).startswith(BACKFILL_PREFIX) & F.col(LANDED_FILE).endswith(LANDING_SUFFIX)


def loaded_rows(feed: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """Every key of every load with ``columns`` of its clean row before and after, null where there is none.

    ``feed`` holds the landed rows.  The backfill comes first and has a null
    file, then come the daily files in landing order.
    """
    daily = is_daily_file(LANDED_FILE)
    keyed = feed.where(F.col(KEY).isNotNull() & (daily | is_backfill_file()))
    newest = [F.col(VERSION).desc_nulls_last(), *last_tie_breakers(keyed)]
    # Backfill rows have no file here: together they are the state before the first load.
    placed = keyed.withColumns({LANDED_AT: F.when(daily, F.col(LANDED_AT)), LANDED_FILE: F.when(daily, F.col(LANDED_FILE))})
    states = clean_projection(top_per_key(placed, [KEY, LANDED_FILE], newest), keep=(LANDED_AT, LANDED_FILE))

    row = F.when(F.col(CREATED).isNotNull(), F.struct(*columns))
    loads = Window.partitionBy(KEY).orderBy(F.col(LANDED_AT).asc_nulls_first(), F.col(LANDED_FILE).asc_nulls_first())
    return states.select(KEY, LANDED_AT, LANDED_FILE, row.alias("after")).withColumn("before", F.lag("after").over(loads))


def clean_changes(feed: DataFrame, audited=AUDITED) -> DataFrame:
    """One row per daily file and key whose clean row the file added, changed or removed.

    A clean row is removed when the row that replaces it has no valid
    creation time.  The ``audited`` columns are given as before and after the
    load, null where there was no clean row.
    """
    sides = loaded_rows(feed)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return sides.where(F.col(LANDED_FILE).isNotNull() & ~F.col("before").eqNullSafe(F.col("after"))).select(
        LANDED_FILE,
        KEY,
        change.alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("before", "after") for c in audited],
    )
