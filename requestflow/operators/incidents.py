"""Duplicate reports grouped under the incident that they finally refer to.

A duplicate names its parent, which may be a duplicate itself.  Every round
doubles how far each request looks along its chain, so a chain of any length
takes a logarithmic number of joins.  They are merge joins: broadcasts would
take the links through the driver once a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.schema import CLOSED, CREATED, KEY
from requestflow.session import stored

PARENT = "parent_sr_number"


def chain_ends(links: DataFrame) -> DataFrame:
    """``node`` and ``end``, where the chain of ``links`` (node, parent; one row per node) leads.

    The end is the first node without a link of its own, or the smallest
    node of the loop that the chain runs into.
    """
    # "low" is the smallest of the nodes from "node" up to, but not including, "end".
    steps = stored(links.select("node", F.col("parent").alias("end"), F.col("node").alias("low"), F.lit(False).alias("done")), "chains")
    reach, before = 1, None
    while (open_ := steps.where("not done").count()) and (open_ != before or reach < open_):
        further = steps.select(F.col("node").alias("end"), F.struct("end", "low", "done").alias("next")).hint("merge")
        moved = steps.where("not done").join(further, "end", "left").select(
            "node",
            F.coalesce("next.end", "end").alias("end"),
            F.least("low", "next.low").alias("low"),
            F.coalesce("next.done", F.lit(True)).alias("done"),
        )
        steps = stored(steps.where("done").unionByName(moved), "chains")
        reach, before = 2 * reach, open_
    # What is still open runs in loops: "end" lies on the loop, and its own "low" has seen all of it.
    loops = steps.where("not done")
    smallest = loops.select(F.col("node").alias("end"), F.col("low").alias("first")).hint("merge")
    return steps.where("done").select("node", "end").union(loops.join(smallest, "end").select("node", "first"))


def duplicate_incidents(clean: DataFrame) -> DataFrame:
    """One row per incident: its clean requests, how many are open, the first and the last creation time.

    ``clean`` holds clean rows with their ``parent_sr_number``.  A parent that
    isn't among them is an incident all the same.
    """
    requests = stored(clean.select(KEY, PARENT, CREATED, CLOSED), "reports")
    ends = chain_ends(requests.where(F.col(PARENT).isNotNull()).select(F.col(KEY).alias("node"), F.col(PARENT).alias("parent")))
    placed = requests.join(ends.withColumnRenamed("node", KEY).hint("merge"), KEY, "left")
    return placed.groupBy(F.coalesce("end", KEY).alias("incident_number")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col(CLOSED).isNull()).alias("open_count"),
        F.min(CREATED).alias("first_created"),
        F.max(CREATED).alias("last_created"),
    )
