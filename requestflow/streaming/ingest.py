"""Structured Streaming over the landing folder.

Both streams read landed JSON Lines files with the declared record schema,
in arrival order (the file source orders by modification time, i.e. landing
time), and record their progress in a checkpoint, so a restart resumes at
the first unconsumed file and never repeats one.
``trigger(availableNow=True)`` consumes what is there and stops, which suits
a scheduled job; the same code runs continuously with a processing-time
trigger.

The order of files matters: under the "source always wins" upsert rule, a
late file's older rows must overwrite the newer rows that landed before it,
exactly as when the file is applied on its own.  The ingest takes every
pending file at once, so an extract's parts are never separated, and reduces
them with ``latest_in_file_order`` to exactly the batch that applying them
one by one amounts to.  The raw table is rewritten once per trigger.

``foreachBatch`` may run a batch again after a failure.  The ingest keeps a
record of the batch inside the raw-table version that it publishes and skips
a batch that has one; the check stream writes one folder per batch id and
skips one that is complete.  A retried batch therefore applies at most once.
Consumed files move to the archive folder after their upsert is published;
a retried batch moves whatever is still left, and reads nothing once its
version exists, so moved files are never needed again.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestflow.operators.quality import file_checks
from requestflow.operators.upsert import DEFAULT_BROADCAST_ROWS
from requestflow.plans.pipeline import apply_batch
from requestflow.schema import CHECK_SCHEMA, DAILY_GLOB, LANDED_FILE, LANDED_GLOB, RAW_SCHEMA
from requestflow.sources import fs
from requestflow.sources.landing import archive_to, landed_name, landing_entry
from requestflow.sources.tables import TableStore

log = logging.getLogger(__name__)


LANDED_TIME = "_landed_time"
LANDED_PATH = "_landed_path"
SOURCE_FILES = "_source_files"


def landed_stream(spark: SparkSession, landing_dir: str, pattern: str) -> DataFrame:
    """Landed files as a stream with ``landed_file``, its path and its landing time."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{landing_dir.rstrip('/')}/{pattern}")
        .withColumn(LANDED_FILE, landed_name())
        .withColumn(LANDED_TIME, F.col("_metadata.file_modification_time"))
        .withColumn(LANDED_PATH, landing_entry())
    )


def _base_version(spark: SparkSession, checkpoint_dir: str, store: TableStore, raw: str) -> int:
    """The raw version the stream started from, fixed on its first run."""
    marker = f"{checkpoint_dir.rstrip('/')}/_base_version"
    if fs.exists(spark, f"{marker}/_SUCCESS"):
        return int(spark.read.json(marker).first()["base"])
    base = store.current_version(raw) or 0
    schema = T.StructType([T.StructField("base", T.LongType())])
    spark.createDataFrame([(base,)], schema).coalesce(1).write.mode("ignore").json(marker)
    return base


def batch_record(checkpoint_dir: str, batch_id: int) -> str:
    """Where a raw version lists the files of the stream batch that made it; other jobs' versions have none."""
    stream = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{SOURCE_FILES}/{stream}-{batch_id}"


def ingest_landed_files(
    store: TableStore,
    landing_dir: str,
    checkpoint_dir: str,
    raw: str = "raw_requests",
    pattern: str = DAILY_GLOB,
    archive_dir: str | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> int | None:
    """Upsert each newly landed daily file into the raw table, once, in landing order.

    The raw table must exist (seeded by the backfill).  Runs until the files
    present are consumed; returns the raw table's current version.
    """
    spark = store.spark
    base = _base_version(spark, checkpoint_dir, store, raw)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Other jobs publish versions too, so a batch is known by its own
        # record inside the version that holds it, not by a version number.
        name = batch_record(checkpoint_dir, batch_id)
        later = [v for v in reversed(store.versions(raw)) if v > base]
        version = next((v for v in later if fs.exists(spark, f"{store.path(raw, v)}/{name}")), None)
        if version is not None:
            record = f"{store.path(raw, version)}/{name}"
            # Applied before a failure: its data is in place and its files
            # are listed in the version; only archiving may be left.
            log.info("batch %s already applied as %s version %s", batch_id, raw, version)
            files = [r[0] for r in spark.read.schema("path string").json(record).collect()]
        else:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                # One row per landed extract, a handful a day; never data rows.
                files = sorted(r[0] for r in batch.select(LANDED_PATH).distinct().collect())
                listing = spark.createDataFrame([(f,) for f in files], "path string")

                def remember(staging: str) -> None:
                    listing.coalesce(1).write.json(f"{staging}/{name}")

                apply_batch(
                    store,
                    batch.drop(LANDED_PATH),
                    raw,
                    broadcast_rows=broadcast_rows,
                    file_order=(LANDED_TIME, LANDED_FILE),
                    annotate=remember,
                )
            finally:
                batch.unpersist()
        if archive_dir:
            archive_to(spark, files, archive_dir)

    query = (
        landed_stream(spark, landing_dir, pattern)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.current_version(raw)


def check_landed_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    pattern: str = LANDED_GLOB,
) -> DataFrame:
    """Run the four batch checks on every landed file as it arrives.

    Checks are computed per file (grouped by ``landed_file``), so a
    micro-batch may hold any number of files.  Check rows of batch ``b`` go
    to ``out_dir/batch=b``; the result is every check row written so far.
    """
    out_dir = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/batch={batch_id}"
        if fs.exists(spark, f"{target}/_SUCCESS"):
            return
        file_checks(batch.drop(LANDED_TIME, LANDED_PATH)).write.mode("overwrite").parquet(target)

    query = (
        landed_stream(spark, landing_dir, pattern)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not fs.exists(spark, out_dir):
        schema = T.StructType([T.StructField(LANDED_FILE, T.StringType())] + CHECK_SCHEMA.fields)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir).select(LANDED_FILE, "check_name", "severity", "failing_rows", "passed")
