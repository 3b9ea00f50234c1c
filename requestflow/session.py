"""Where jobs keep their tables: the cluster's shared checkpoint folder.

Jobs that publish tables or run streams need durable storage that every
executor sees.  They use the folder the session names in
``spark.checkpoint.dir``; a caller sets it (tests set a temporary one).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local-mode session without one gets a fresh temporary folder (there
    is only one machine); on a cluster the setting is required.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="requestflow-")
        spark.sparkContext.setCheckpointDir(d)
        spark.conf.set(CHECKPOINT_CONF, d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/requestflow/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a run folder and read it back, so that later uses share one computation."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
