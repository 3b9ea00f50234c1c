"""The service-request jobs: backfill, daily load, clean, reporting, report.

Each job reads published tables, builds its result declaratively and
publishes through a ``TableStore``: a new version is written, checked and
only then made current, so a failed step leaves every table as it was and
the steps after it do not run.  Jobs never collect data rows; the only
values brought to the driver are check rows and row counts.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.functions.days import as_date
from requestflow.operators import metrics
from requestflow.operators.clean import clean_from_current, clean_rows
from requestflow.operators.dedup import latest_in_file_order, latest_per_key, row_fingerprint
from requestflow.operators.filters import geo_points
from requestflow.operators.quality import batch_checks, enforce, require_refreshed, require_unique
from requestflow.operators.report import daily_report
from requestflow.operators.upsert import DEFAULT_BROADCAST_ROWS, align, fits_broadcast, upsert
from requestflow.schema import KEY, LANDED_FILE, RAW_SCHEMA
from requestflow.sources import fs
from requestflow.sources.landing import archive, pending_files, read_landed
from requestflow.sources.tables import TableStore

log = logging.getLogger(__name__)

RAW_TABLE = "raw_requests"
# Metadata kept inside a published version (Parquet readers skip "_" names):
# the keys a raw version changed, and the raw version a clean version reflects.
TOUCHED_KEYS = "_touched_keys"
SOURCE_VERSION = "_raw_version"
# Inside a refreshed clean version: what it adds to the grouped figures of the one before.
FIGURES_CHANGE = "_figures_change"
# The grouped figures behind the reporting tables, and inside each version the clean version they sum up.
FIGURES_TABLE = "reporting_figures"
SUMMED_VERSION = "_clean_version"
CLEAN_TABLE = "clean_requests"
REPORT_TABLE = "daily_report"

# The reporting tables and how each is computed from the clean table.
REPORTING = {
    "requests_by_ward": metrics.requests_by_ward,
    "requests_by_type": metrics.requests_by_type,
    "response_time_by_type": metrics.response_time_by_type,
    "resolution_rate": metrics.resolution_rate,
    "daily_volume": metrics.daily_volume,
    "geo_points": geo_points,
}


@dataclass
class LoadResult:
    version: int | None
    checks: list = field(default_factory=list)
    files: list = field(default_factory=list)
    archived: list = field(default_factory=list)


def backfill(store: TableStore, records: DataFrame, raw: str = RAW_TABLE, buckets: int | None = None) -> tuple[int, int]:
    """Seed the raw table: create it if absent, then upsert every record as is.

    A new table can be bucketed by key, so that batches too large to
    broadcast are merged without a shuffle of the table.
    Nothing is deduplicated, validated or cast.  Returns the published
    version and the raw table's row count after the load.
    """
    if not store.exists(raw):
        # A new table holding every record is what creating it empty and
        # upserting into it gives; it is written once.
        rows = align(records, RAW_SCHEMA)
        if buckets:
            # Few files a bucket; rows without a key, which no join asks for, are spread over all tasks.
            spread = F.when(F.col(KEY).isNull(), row_fingerprint(rows))
            rows = rows.repartition(buckets, F.col(KEY), spread)
        version = store.publish(raw, rows, buckets=(KEY, buckets) if buckets else None)
    else:
        target = store.read(raw)
        records = align(records, target.schema)
        # Into an empty table every record is inserted: no join is needed.
        merged = target.unionByName(records) if target.isEmpty() else upsert(target, records)
        version = store.publish(raw, merged)
    count = store.read(raw, version).count()
    log.info("raw table %s version %s: %s rows after the backfill", raw, version, count)
    return version, count


def apply_batch(
    store: TableStore,
    batch: DataFrame,
    raw: str = RAW_TABLE,
    version: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    file_order: tuple[str, ...] | None = None,
    annotate=None,
) -> int:
    """Upsert a batch's latest row per key into the raw table and publish it.

    Without ``file_order`` the batch is taken together: each key's newest
    row wins, whatever file it came from.  With ``file_order`` (columns
    ordering the batch's files, plus ``landed_file``) the result is that of
    applying the files one by one in that order.

    The reduced batch feeds several branches of the upsert (the lookup, the
    inserts, the null keys), so it is computed once and kept for the
    duration of the write; if cached blocks are lost Spark recomputes them
    from the batch's files, which stay in place until the upsert is
    published.
    """
    target = store.read(raw)
    if file_order:
        reduced = latest_in_file_order(batch, file_order)
    else:
        reduced = latest_per_key(batch)
    latest = align(reduced, target.schema).persist(StorageLevel.MEMORY_AND_DISK)
    keys = latest.where(F.col(KEY).isNotNull()).select(KEY).distinct()

    def record(staging: str) -> None:
        # The keys this version changed, kept with it so the clean table can
        # be refreshed for just those keys.
        keys.write.parquet(f"{staging}/{TOUCHED_KEYS}")
        if annotate is not None:
            annotate(staging)

    try:
        merged = upsert(target, latest, broadcast_rows=broadcast_rows, source_unique=True)
        return store.publish(raw, merged, version=version, annotate=record)
    finally:
        latest.unpersist()


def daily_load(
    store: TableStore,
    landing_dir: str,
    raw: str = RAW_TABLE,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    paths: list[str] | None = None,
    annotate=None,
) -> LoadResult:
    """Load the pending daily files, or just ``paths``: check, keep each key's latest row, upsert, archive.

    The files are listed once; exactly those are read (declared schema,
    fail-fast parsing), upserted, and -- after the new raw version is
    published -- moved to the archive folder.  An empty batch fails the
    ``non_empty`` check and stops the job with the table unchanged.
    """
    spark = store.spark
    paths = pending_files(spark, landing_dir) if paths is None else paths
    batch = read_landed(spark, paths).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checks = enforce(batch_checks(batch), "daily batch")
        store.create_if_absent(raw, RAW_SCHEMA)
        mark = None if annotate is None else lambda staging: annotate(staging, paths)
        version = apply_batch(store, batch.drop(LANDED_FILE), raw, broadcast_rows=broadcast_rows, annotate=mark)
    finally:
        batch.unpersist()
    moved = archive(spark, paths, landing_dir)
    return LoadResult(version=version, checks=checks, files=paths, archived=moved)


def _mark_source(store: TableStore, raw_version: int | None):
    """An annotation recording which raw version a clean version reflects."""
    if raw_version is None:
        return None
    marker = store.spark.createDataFrame([(raw_version,)], "raw_version long")

    def annotate(staging: str) -> None:
        marker.coalesce(1).write.json(f"{staging}/{SOURCE_VERSION}")

    return annotate


def _source_version(store: TableStore, clean: str, version: int) -> int | None:
    path = f"{store.path(clean, version)}/{SOURCE_VERSION}"
    if not fs.exists(store.spark, path):
        return None
    return int(store.spark.read.json(path).first()["raw_version"])


def rebuild_clean(
    store: TableStore,
    raw_rows: DataFrame,
    clean: str = CLEAN_TABLE,
    raw_version: int | None = None,
    one_per_key: bool = False,
) -> tuple[int, int]:
    """Rebuild the clean table from raw rows; promote only if keys are unique.

    The uniqueness check runs on the candidate files actually written.
    Rows are sorted by creation time within each task before writing (no
    extra shuffle), so every file's row groups cover narrow time ranges and
    day filters on the published table skip most of them.  ``raw_version``,
    when given, is recorded with the clean version.  ``one_per_key`` says
    that the raw rows are already each key's latest.  Returns the published
    version and its row count.
    """
    rows = clean_from_current(raw_rows) if one_per_key else clean_rows(raw_rows)
    candidate = rows.sortWithinPartitions("created_date")
    version = store.publish(clean, candidate, check=require_unique, annotate=_mark_source(store, raw_version))
    count = store.read(clean, version).count()
    log.info("clean table %s version %s: %s rows", clean, version, count)
    return version, count


def refresh_clean(
    store: TableStore,
    raw: str = RAW_TABLE,
    clean: str = CLEAN_TABLE,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> tuple[int, int, bool]:
    """Bring the clean table up to the current raw version, touching only changed keys.

    A clean row depends on its own key's raw rows only.  When the clean
    table reflects the raw version just before the current one, and that
    version recorded the keys it changed (a bounded set, checked before it
    is broadcast), only those keys are recomputed: their raw rows are found
    by a map-side semi join, the other clean rows are kept by a map-side
    anti join, and neither big table is shuffled.  Otherwise the table is
    rebuilt in full.  Returns the version, its row count and whether the
    refresh was incremental.
    """
    spark = store.spark
    raw_version = store.current_version(raw)
    clean_version = store.current_version(clean)
    keys_path = f"{store.path(raw, raw_version)}/{TOUCHED_KEYS}"
    incremental = (
        clean_version is not None
        and raw_version is not None
        and _source_version(store, clean, clean_version) == raw_version - 1
        and fs.exists(spark, keys_path)
    )
    if incremental:
        keys = spark.read.parquet(keys_path)
        incremental = fits_broadcast(keys, broadcast_rows)
    if not incremental:
        version, count = rebuild_clean(store, store.read(raw, raw_version), clean, raw_version)
        return version, count, False
    touched = F.broadcast(keys)
    previous = store.read(clean, clean_version)
    # One row per touched key at most, each read for the table and for the change of its figures.
    fresh = clean_rows(store.read(raw, raw_version).join(touched, KEY, "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    replaced = previous.join(touched, KEY, "left_semi").select(*metrics.ROLLUP_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    candidate = previous.join(touched, KEY, "left_anti").unionByName(fresh).sortWithinPartitions("created_date")
    mark_source = _mark_source(store, raw_version)

    def annotate(staging: str) -> None:
        mark_source(staging)
        metrics.rollup_change(replaced, fresh).coalesce(1).write.parquet(f"{staging}/{FIGURES_CHANGE}")

    try:
        check = lambda written: require_refreshed(written, previous.count() - replaced.count(), keys)
        version = store.publish(clean, candidate, check=check, annotate=annotate)
    finally:
        fresh.unpersist()
        replaced.unpersist()
    count = store.read(clean, version).count()
    log.info("clean table %s version %s: %s rows, refreshed for changed keys", clean, version, count)
    return version, count, True


def refresh_figures(store: TableStore, clean: str, clean_version: int | None) -> DataFrame:
    """The grouped figures of a clean version, from those of the version before where it can be.

    They are counts and sums, so a refreshed clean table only adds the
    change that was recorded with it, and isn't read.  After a full rebuild,
    or if a version was left out, the figures are counted anew in one scan.
    """
    current = store.current_version(FIGURES_TABLE)
    text = None if current is None else fs.read_text(store.spark, f"{store.path(FIGURES_TABLE, current)}/{SUMMED_VERSION}")
    summed = json.loads(text) if text else None
    if summed == [clean, clean_version]:
        return store.read(FIGURES_TABLE, current)
    change = f"{store.path(clean, clean_version)}/{FIGURES_CHANGE}"
    if summed == [clean, clean_version - 1] and fs.exists(store.spark, change):
        figures = metrics.summed_rollups(store.read(FIGURES_TABLE, current), store.spark.read.parquet(change))
    else:
        figures = metrics.reporting_rollup(store.read(clean, clean_version))
    mark = lambda staging: fs.write_text(store.spark, f"{staging}/{SUMMED_VERSION}", json.dumps([clean, clean_version]))
    return store.read(FIGURES_TABLE, store.publish(FIGURES_TABLE, figures, annotate=mark))


def refresh_reporting(store: TableStore, clean: str = CLEAN_TABLE) -> dict[str, int]:
    """Bring the six reporting tables up to one snapshot of the clean table.

    The snapshot is a fixed published version; each table is replaced in
    turn.  The five grouped tables are read off ``refresh_figures``, which
    hold one row per ward, type, status and day, and the map points come
    from a filtered projection.
    """
    clean_version = store.current_version(clean)
    snapshot = store.read(clean, clean_version)
    figures = refresh_figures(store, clean, clean_version)
    versions = {}
    for name, build in REPORTING.items():
        table = build(snapshot) if name == "geo_points" else metrics.from_rollup(figures, name)
        versions[name] = store.publish(name, table)
    return versions


def publish_report(store: TableStore, day, clean: str = CLEAN_TABLE, name: str = REPORT_TABLE) -> int:
    """Build the day's report from the current clean table and publish it beside those of other days."""
    rows = daily_report(store.read(clean), day)
    if store.exists(name):
        rows = store.read(name).where(F.col("report_date") != F.lit(as_date(day))).unionByName(rows)
    return store.publish(name, rows)
