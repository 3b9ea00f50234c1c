"""The extract step: read the request API and land one dated extract.

The API is read in parallel slices of time (see ``sources.paged_source``)
and its records go straight to the landing folder.  A failed page fails the
job and lands nothing; so does an extract without records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from requestflow.schema import BACKFILL_PREFIX, DAILY_PREFIX, LANDING_SUFFIX
from requestflow.sources import paged_source
from requestflow.sources.landing import land_json_lines, records_as_json


def _land(spark: SparkSession, landing_dir: str, name: str, source: str, options: dict) -> list[str]:
    if source == paged_source.FORMAT:
        paged_source.register(spark)
    records = spark.read.format(source).options(**options).load()
    return land_json_lines(spark, records_as_json(records, keep=[F.lit(name).alias("file_name")]), landing_dir)


def extract_day(spark: SparkSession, landing_dir: str, day, source: str = paged_source.FORMAT, **options) -> list[str]:
    """Land the requests created or changed on ``day``; returns the landed name, or nothing.

    ``options`` go to the data source: ``url``, ``slices``, ``page_size`` ...
    """
    start = dt.date.fromisoformat(str(day))
    window = {"mode": "changed", "start": f"{start}", "end": f"{start + dt.timedelta(days=1)}"}
    return _land(spark, landing_dir, f"{DAILY_PREFIX}{start}{LANDING_SUFFIX}", source, window | options)


def extract_backfill(
    spark: SparkSession, landing_dir: str, as_of, days: int = 90, source: str = paged_source.FORMAT, **options
) -> list[str]:
    """Land the requests created in the ``days`` before ``as_of`` and since; named after the day of ``as_of``."""
    moment = dt.datetime.fromisoformat(str(as_of))
    window = {"mode": "created", "start": (moment - dt.timedelta(days=days)).isoformat()}
    return _land(spark, landing_dir, f"{BACKFILL_PREFIX}{moment.date()}{LANDING_SUFFIX}", source, window | options)
