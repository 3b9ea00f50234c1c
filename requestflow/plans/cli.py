"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m``.

    python -m requestflow.plans.cli extract   --landing L --url U (--day 2024-04-15 | --backfill-as-of 2024-04-15T08:00:00)
    python -m requestflow.plans.cli backfill  --tables T --landing L
    python -m requestflow.plans.cli daily-run --tables T --landing L --as-of 2024-04-16T08:00:00 [--url U]
    python -m requestflow.plans.cli run-files --tables T --landing L
    python -m requestflow.plans.cli clean     --tables T
    python -m requestflow.plans.cli aggregate --tables T
    python -m requestflow.plans.cli ingest    --tables T --landing L --checkpoint C [--archive A]
    python -m requestflow.plans.cli report    --tables T --day 2024-04-15

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` sets.  A
failed step exits non-zero and leaves every published table as it was; the
next ``daily-run`` or ``run-files`` goes on from that step, and ``clean`` and
``aggregate`` run that step of the latest run by itself.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from requestflow.functions.days import previous_day
from requestflow.plans import pipeline, runs
from requestflow.plans.extract import extract_backfill, extract_day
from requestflow.schema import BACKFILL_PREFIX, LANDING_SUFFIX
from requestflow.sources.landing import pending_files, read_landed
from requestflow.sources.tables import TableStore
from requestflow.streaming.ingest import ingest_landed_files


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="requestflow", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    e = sub.add_parser("extract")
    e.add_argument("--landing", required=True, help="landing folder of extract files")
    e.add_argument("--url", required=True, help="address of the request API")
    span = e.add_mutually_exclusive_group(required=True)
    span.add_argument("--day", help="land the requests created or changed on this day")
    span.add_argument("--backfill-as-of", help="land the requests created in the 90 days before this time, and since")
    for name in ("backfill", "daily-run", "run-files", "clean", "aggregate", "ingest", "report"):
        c = sub.add_parser(name)
        c.add_argument("--tables", required=True, help="root folder of the published tables")
        if name not in ("clean", "aggregate", "report"):
            c.add_argument("--landing", required=True, help="landing folder of extract files")
        if name == "backfill":
            c.add_argument("--buckets", type=int, default=None, help="bucket a new raw table by key, for batches too large to broadcast; at least as many as shuffle partitions")
        if name == "daily-run":
            c.add_argument("--as-of", required=True, help="run time; the report covers the day before")
            c.add_argument("--url", default=None, help="address of the request API, to extract that day first")
        if name == "ingest":
            c.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
            c.add_argument("--archive", default=None, help="folder for consumed files")
        if name == "report":
            c.add_argument("--day", required=True, help="day to report on, YYYY-MM-DD")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    if args.command == "extract":
        if args.day:
            return {"landed": extract_day(spark, args.landing, args.day, url=args.url)}
        return {"landed": extract_backfill(spark, args.landing, args.backfill_as_of, url=args.url)}
    store = TableStore(spark, args.tables)
    if args.command == "backfill":
        files = pending_files(spark, args.landing, BACKFILL_PREFIX + "*" + LANDING_SUFFIX)
        version, rows = pipeline.backfill(store, read_landed(spark, files).drop("landed_file"), buckets=args.buckets)
        return {"raw_version": version, "raw_rows": rows, "files": files}
    if args.command == "daily-run":
        out = runs.daily_run(store, args.landing, args.as_of, {"url": args.url} if args.url else None)
        out["checks"] = [r.asDict() for r in out.get("checks", [])]
        out["report_day"] = str(previous_day(args.as_of))
        return out
    if args.command == "run-files":
        return {"runs": runs.run_each_file(store, args.landing)}
    if args.command in ("clean", "aggregate"):
        return runs.repeat(store, args.command)
    if args.command == "ingest":
        version = ingest_landed_files(store, args.landing, args.checkpoint, archive_dir=args.archive)
        return {"raw_version": version}
    version = pipeline.publish_report(store, args.day)
    return {"report_version": version}


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"requestflow-{args.command}").getOrCreate()
    try:
        print(json.dumps(run(args, spark), default=str))
    except Exception:
        logging.getLogger("requestflow").exception("%s failed", args.command)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
