"""Exact duplicates, with the frequent texts split off before the shuffle.

A Misra-Gries summary names the digests that may be frequent.  Their exact
counts and winners come from a map-side aggregate of at most ``heavy`` rows,
which is broadcast, so every copy of a frequent text is decided where it was
read.  Only the other digests are shuffled; none of those has more than
about ``rows / heavy`` copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.llm.staging import fresh, stage

HEAVY = 2_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the unchanged text, in lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent(rows: DataFrame, column: str, heavy: int) -> DataFrame:
    """At most ``heavy`` values of ``column``: those a Misra-Gries summary of all rows holds as most frequent."""
    top = rows.agg(F.expr(f"approx_top_k(`{column}`, {heavy}, {4 * heavy})").alias("top"))
    return top.select(F.explode("top").alias("t")).where("t.count > 1").select(F.col("t.item").alias(column))


def digests(docs: DataFrame, id: str, text: str) -> DataFrame:
    """A stored table of id, digest and a number for each row, which tells rows that repeat an id apart."""
    return stage(docs.select(F.col(id).alias("id"), text_digest(F.col(text)).alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")


def frequent_winners(rows: DataFrame, heavy: int) -> DataFrame:
    """digest, winner (id, row) and size of the frequent digests, counted over all rows."""
    often = F.broadcast(frequent(rows, "digest", heavy))
    found = rows.join(often, "digest", "left_semi").groupBy("digest").agg(F.max(F.struct("id", "row")).alias("winner"), F.count("*").alias("size"))
    return F.broadcast(stage(found, "winners"))


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", heavy: int = HEAVY) -> DataFrame:
    """One row per row of ``docs``: ``id``, keep_id, group_size, kept, text_sha256.

    Of rows with equal texts the one with the largest id is kept; a null id
    is the smallest, and of rows that repeat an id exactly one is kept.  An
    empty table gives an empty result.
    """
    rows = digests(docs, id, text)
    split = rows.join(frequent_winners(rows, heavy), "digest", "left")
    same = Window.partitionBy("digest")
    rest = split.where("size is null").select("id", "row", "digest", F.max(F.struct("id", "row")).over(same).alias("winner"), F.count("*").over(same).alias("size"))
    return split.where("size is not null").select(rest.columns).union(rest).select(
        F.col("id").alias(id),
        F.col("winner.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", heavy: int = HEAVY) -> DataFrame:
    """``docs`` with one row of each text, the one with the largest id, all its columns unchanged.

    Losing copies of frequent texts are dropped where they are read.
    """
    digest, keep, size, rank = fresh(docs, "digest", "keep", "size", "rank")
    winners = frequent_winners(digests(docs, id, text), heavy).select(F.col("digest").alias(digest), F.col("winner.id").alias(keep), F.col("size").alias(size))
    split = docs.withColumn(digest, text_digest(F.col(text))).join(F.broadcast(winners), digest, "left")
    first = Window.partitionBy(digest).orderBy(F.col(id).desc_nulls_last())
    left = split.where(F.col(size).isNull() | F.col(id).eqNullSafe(F.col(keep)))
    return left.withColumn(rank, F.row_number().over(first)).where(F.col(rank) == 1).select(docs.columns)
