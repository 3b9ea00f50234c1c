"""How requests and reporting tables stood at any time, from the landed files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestflow.functions.parsing import days_between, parse_timestamp, round_half_up_ratio
from requestflow.operators.changes import is_backfill_file, loaded_rows
from requestflow.operators.clean import clean_projection
from requestflow.operators.dedup import last_tie_breakers, top_per_key
from requestflow.operators.filters import is_daily_file
from requestflow.schema import CLEAN_COLUMNS, KEY, LANDED_AT, LANDED_FILE, VERSION

STATE_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c not in (KEY, VERSION))
#: All that the grouped tables need of a clean row.
_GROUPED = ("ward", "sr_type", "status", "created_date", "closed_date")
_FIGURES = ("n", "still_open", "closed_n", "closed_days")


def request_history(feed: DataFrame) -> DataFrame:
    """Every version of every request: its typed fields, and from when to when they held.

    Landed rows are states, dated by their last change, so a file that lands
    late falls into its place.  One without a valid date comes first.  Of
    several rows with one date the one that landed last counts, and states
    that agree in all ``STATE_COLUMNS`` are one version.  The newest version
    has no ``valid_to``.
    """
    keyed = feed.where(F.col(KEY).isNotNull()).withColumn("valid_from", parse_timestamp(VERSION))
    landed_last = [F.col(LANDED_AT).desc_nulls_last(), *last_tie_breakers(keyed)]
    states = clean_projection(top_per_key(keyed, [KEY, "valid_from"], landed_last), keep=("valid_from",))
    in_time = Window.partitionBy(KEY).orderBy(F.col("valid_from").asc_nulls_first())
    row = F.struct(*STATE_COLUMNS)
    # A null ``before`` is the oldest state, as a struct of nulls isn't null itself.
    changed = states.withColumn("before", F.lag(row).over(in_time)).where(F.col("before").isNull() | ~row.eqNullSafe(F.col("before")))
    followed = F.lead(F.lit(True), 1, False).over(in_time)
    return changed.select(
        KEY,
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        (~followed).alias("is_current"),
        *STATE_COLUMNS,
    )


def loads(feed: DataFrame) -> DataFrame:
    """landed_file and its place (from 1) in the order of loading: the backfill, then the daily files as they landed.

    One row per file, so the window without partitions stays small.
    """
    files = feed.where(is_backfill_file() | is_daily_file(LANDED_FILE)).groupBy(LANDED_FILE).agg(F.max(LANDED_AT).alias(LANDED_AT))
    seeds = files.where(is_backfill_file()).agg(F.max(LANDED_FILE).alias(LANDED_FILE)).where(F.col(LANDED_FILE).isNotNull())
    order = Window.orderBy(F.col(LANDED_AT).asc_nulls_first(), LANDED_FILE)
    ordered = seeds.withColumn(LANDED_AT, F.lit(None).cast("timestamp_ntz")).unionByName(files.where(is_daily_file(LANDED_FILE)))
    return ordered.select(LANDED_FILE, F.row_number().over(order).alias("load"))


def group_changes(feed: DataFrame) -> DataFrame:
    """What each load adds to the figures of each group: grouping, value, landed_file and signed figures.

    A load takes the old row of each of its keys out of the row's ward, type,
    status and creation date, and puts the new one in.  So the work is that
    of the loaded rows, not of the table that they change.
    """
    side = lambda name, sign: F.when(F.col(name).isNotNull(), F.struct(F.lit(sign).alias("sign"), *[F.col(f"{name}.{c}") for c in _GROUPED]))
    moved = loaded_rows(feed, _GROUPED).select(LANDED_FILE, F.explode(F.array_compact(F.array(side("before", -1), side("after", 1)))).alias("r")).select(LANDED_FILE, "r.*")
    closed = F.col("closed_date").isNotNull()
    signed = moved.select(
        LANDED_FILE,
        F.col("sign").alias("n"),
        F.when(closed, 0).otherwise(F.col("sign")).alias("still_open"),
        F.when(closed, F.col("sign")).otherwise(0).alias("closed_n"),
        F.when(closed, F.col("sign") * days_between("closed_date", "created_date")).otherwise(0).alias("closed_days"),
        F.explode(F.create_map(*[x for name, value in (("ward", F.col("ward")), ("sr_type", F.col("sr_type")), ("status", F.col("status")), ("request_date", F.to_date("created_date").cast("string"))) for x in (F.lit(name), value)])).alias("grouping", "value"),
    )
    return signed.groupBy("grouping", "value", LANDED_FILE).agg(*[F.sum(c).alias(c) for c in _FIGURES])


def reporting_history(feed: DataFrame) -> DataFrame:
    """The five grouped reporting tables after every load: landed_file, report_table, group_value, request_count, measure.

    The figures of a group after a load are the sum of all changes so far.
    ``measure`` is the mean days to close, the share of all requests or the
    number still open, where the table has one.
    """
    order = loads(feed)
    placed = group_changes(feed).join(F.broadcast(order), LANDED_FILE, "left").withColumn("load", F.coalesce("load", F.lit(1))).drop(LANDED_FILE)
    so_far = Window.partitionBy("grouping", "value").orderBy("load")
    last = order.agg(F.max("load").alias("last"))
    spans = placed.select("grouping", "value", "load", F.lead("load").over(so_far).alias("next"), *[F.sum(c).over(so_far).alias(c) for c in _FIGURES])
    # A group stands as it is until the next load that changes it.
    until = F.coalesce(F.col("next") - 1, F.col("last"))
    stood = spans.where("n > 0").join(F.broadcast(last)).withColumn("load", F.explode(F.sequence("load", until)))
    share = round_half_up_ratio(F.col("n") * 100, F.sum("n").over(Window.partitionBy("grouping", "load")))
    figure = lambda table, count, measure: F.struct(F.lit(table).alias("report_table"), count.alias("request_count"), measure.cast("double").alias("measure"))
    none, n = F.lit(None), F.col("n")
    mean = F.when(F.col("closed_n") > 0, round_half_up_ratio(F.col("closed_days"), F.col("closed_n")))
    tables = (
        F.when(F.col("grouping") == "ward", F.array(figure("requests_by_ward", n, none)))
        .when(F.col("grouping") == "sr_type", F.array(figure("requests_by_type", n, none), figure("response_time_by_type", F.col("closed_n"), mean)))
        .when(F.col("grouping") == "status", F.array(figure("resolution_rate", n, F.col("share"))))
        .otherwise(F.array(figure("daily_volume", n, F.col("still_open"))))
    )
    rows = stood.withColumn("share", share).select("load", F.col("value").alias("group_value"), F.explode(tables).alias("t")).select("load", "group_value", "t.*")
    return rows.where("request_count > 0").join(F.broadcast(order), "load").select(LANDED_FILE, "report_table", "group_value", "request_count", "measure")
