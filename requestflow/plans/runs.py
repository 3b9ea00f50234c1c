"""Scheduled runs that can stop anywhere and go on from there.

A run has four steps: load, clean, aggregate and report.  Every finished
step is recorded in a small file beside the tables.  The load is recorded in
the raw version that it publishes, in one rename, so no file is applied twice
and a run is known even if its files were archived before it stopped.  The
other steps only rebuild tables from tables and may run again at any time.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from requestflow.functions.days import previous_day
from requestflow.plans import pipeline
from requestflow.plans.extract import extract_day
from requestflow.sources import fs
from requestflow.sources.landing import archive, pending_files
from requestflow.sources.tables import TableStore

log = logging.getLogger(__name__)

STEPS = ("load", "clean", "aggregate", "report")
STEP_LOG = "run_steps"
#: Inside a raw version: the run that published it.
RUN = "_run"


class Run(NamedTuple):
    """A run whose batch is in the raw table, and the day that it reports on."""

    name: str
    day: dt.date
    files: list[str]


def _record_path(store: TableStore, run: str, step: str) -> str:
    return f"{store.path(STEP_LOG)}/{run}.{step}.json"


def record(store: TableStore, run: str, step: str, row_count: int) -> None:
    text = json.dumps({"landed_file": run, "step": step, "row_count": row_count})
    fs.write_text(store.spark, _record_path(store, run, step), text)


def finished(store: TableStore, run: str, step: str) -> bool:
    return fs.exists(store.spark, _record_path(store, run, step))


def finished_steps(store: TableStore) -> DataFrame:
    """landed_file (the run's name), step and row_count of every finished step."""
    schema = "landed_file string, step string, row_count long"
    if not fs.exists(store.spark, store.path(STEP_LOG)):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).json(store.path(STEP_LOG))


def latest_run(store: TableStore, raw: str = pipeline.RAW_TABLE) -> Run | None:
    """The run that loaded last.  Runs follow one another, so all before it are finished."""
    for version in reversed(store.versions(raw)):
        text = fs.read_text(store.spark, f"{store.path(raw, version)}/{RUN}")
        if text:
            name, day, files = json.loads(text)
            return Run(name, dt.date.fromisoformat(day), files)
    return None


def load(store: TableStore, landing_dir: str, name: str, day, paths: list[str] | None = None) -> dict:
    """Start run ``name``: check, apply and archive its files, by default all that are pending."""

    def mark(staging: str, files: list[str]) -> None:
        fs.write_text(store.spark, f"{staging}/{RUN}", json.dumps([name, str(day), files]))

    loaded = pipeline.daily_load(store, landing_dir, paths=paths, annotate=mark)
    return {"raw_version": loaded.version, "checks": loaded.checks}


def clean(store: TableStore, run: Run) -> tuple[int, dict]:
    version, rows, incremental = pipeline.refresh_clean(store)
    return rows, {"clean_version": version, "clean_rows": rows, "clean_incremental": incremental}


def aggregate(store: TableStore, run: Run) -> tuple[int, dict]:
    versions = pipeline.refresh_reporting(store)
    return sum(store.read(name, v).count() for name, v in versions.items()), {"reporting": versions}


def report(store: TableStore, run: Run) -> tuple[int, dict]:
    version = pipeline.publish_report(store, run.day)
    return store.read(pipeline.REPORT_TABLE, version).where(f"report_date = DATE'{run.day}'").count(), {"report_version": version}


_REBUILD = {"clean": clean, "aggregate": aggregate, "report": report}


def repeat(store: TableStore, step: str) -> dict:
    """Run the clean, aggregate or report step of the latest run, again or for the first time."""
    run = latest_run(store)
    if run is None:
        raise LookupError("no run has loaded a batch yet")
    rows, out = _REBUILD[step](store, run)
    record(store, run.name, step, rows)
    return out


def finish(store: TableStore, landing_dir: str) -> dict | None:
    """Do what is left of the latest run, step by step; None if nothing is.

    A failed step raises, and those after it don't start.
    """
    run = latest_run(store)
    if run is None or finished(store, run.name, STEPS[-1]):
        return None
    archive(store.spark, run.files, landing_dir)
    if not finished(store, run.name, "load"):
        record(store, run.name, "load", store.read(pipeline.RAW_TABLE).count())
    out: dict = {"run": run.name, "day": run.day}
    for step in STEPS[1:]:
        if not finished(store, run.name, step):
            log.info("run %s: %s", run.name, step)
            out |= repeat(store, step)
    return out


def daily_run(store: TableStore, landing_dir: str, as_of, extract: dict | None = None) -> dict:
    """The scheduled job: extract, load, clean, reporting tables, report on the day before ``as_of``.

    ``extract`` holds the options of ``extract_day`` (at least the API's
    ``url``); without it, the job loads what others have landed.  Each step
    starts only when the one before it succeeded.  If the run before stopped,
    it is finished first; if that was the run of the same day, that's all.
    """
    day = previous_day(as_of)
    before = finish(store, landing_dir)
    if before and before["day"] == day:
        return before
    if extract:
        extract_day(store.spark, landing_dir, day, **extract)
    # A second run for the same day, for files that came late, has a name of its own.
    started = load(store, landing_dir, f"{day}.{(store.current_version(pipeline.RAW_TABLE) or 0) + 1}", day)
    return started | finish(store, landing_dir)


def run_each_file(store: TableStore, landing_dir: str) -> list[str]:
    """One run per pending daily file, in landing order, each named after its file and reporting on its day.

    A run that stopped before is finished first.  Returns the names of the runs.
    """
    before = finish(store, landing_dir)
    done = [before["run"]] if before else []
    for path in pending_files(store.spark, landing_dir):
        name = fs.file_name(path)
        load(store, landing_dir, name, re.search(r"\d{4}-\d{2}-\d{2}", name)[0], [path])
        finish(store, landing_dir)
        done.append(name)
    return done
