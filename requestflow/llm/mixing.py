"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.3 times its words gives every document once and
a second time to some.  The fractions (here 0.3 for each document) are
rounded together: two documents meet, and mass, counted in words, moves at
random from one to the other until one of them is 0 or 1.  Every document
keeps its expected number of copies, and the words of a source stay as they
were up to its last open document.

Documents meet in small groups; the one left open by each group moves up to
the next level, so a source of ``n`` documents takes ``log(n) / log(fan_in)``
levels of a distributed reduction, with no group larger than a few
``fan_in``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.llm.staging import fresh, stage

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5, 2, 1)
FAN_IN = 48


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = CYCLE, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size: one row per source) with the target of each.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` of all sizes.  No target passes ``most`` times its source; the
    excess is shared again by weight.  The sources that reach their limit are
    those with the smallest limit per weight, so one ordered pass finds them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = limits.withColumn("level", left / F.sum("weight").over(onwards))
    below = F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("level"))
    # The level of the first source that stays below its limit holds for all after it.
    shared = F.first(below, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return level.select("source", "source_size", F.coalesce(F.col("weight") * shared, F.col("limit")).alias("target"))


def transfer(state: Column, item: Column, seed: int) -> Column:
    """One meeting: ``state`` (open, done) takes in ``item`` (mass, key, p); the one that becomes 0 or 1 joins ``done``."""
    a, b = state["open"], item
    a_free, a_held, b_free, b_held = a["mass"] * (1 - a["p"]), a["mass"] * a["p"], b["mass"] * (1 - b["p"]), b["mass"] * b["p"]
    up, down = F.least(a_free, b_held), F.least(a_held, b_free)
    gains = uniform(seed, a["key"], b["key"]) * (up + down) < down
    a_closes = F.when(gains, a_free <= b_held).otherwise(a_held <= b_free)
    moved = F.when(gains, up).otherwise(-down)
    at = lambda x, mass: F.struct(x["mass"].alias("mass"), x["key"].alias("key"), (x["p"] + mass / x["mass"]).alias("p"))
    closed = F.struct(F.when(a_closes, a["key"]).otherwise(b["key"]).alias("key"), (gains == a_closes).alias("extra"))
    return F.struct(F.when(a_closes, at(b, -moved)).otherwise(at(a, moved)).alias("open"), F.concat(state["done"], F.array(closed)).alias("done"))


def uniform(seed: int, *columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def reduced(items: DataFrame, seed: int, fan_in: int) -> tuple[DataFrame, list[DataFrame]]:
    """Let the ``items`` (part, key, mass above 0, p) of each part meet until one is open: those left open, and the closed ones."""
    # Stored, so that its size is known before the join and a large part isn't shuffled for it.
    counts = stage(items.groupBy("part").agg(F.count("*").alias("n")), "counts")
    level = stage(items.join(counts, "part"), "open")
    most, closed = level.agg(F.max("n")).first()[0] or 0, []
    none = F.array().cast(f"array<struct<key:{dict(items.dtypes)['key']},extra:boolean>>")
    while most > 1:
        meet = F.sort_array(F.collect_list(F.struct((-F.col("mass")).alias("order"), F.struct("mass", "key", "p").alias("item"))))
        group = F.pmod(F.xxhash64(F.lit(seed + len(closed)), "key"), F.ceil(F.col("n") / fan_in))
        met = level.groupBy("part", F.ceil(F.col("n") / fan_in).alias("n"), group.alias("group")).agg(meet.alias("items"))
        start = F.struct(F.col("items")[0]["item"].alias("open"), none.alias("done"))
        state = F.aggregate(F.slice("items", 2, F.size("items")), start, lambda s, x: transfer(s, x["item"], seed))
        level = stage(met.select("part", "n", state.alias("state")), "open")
        closed.append(level.select("part", F.explode("state.done").alias("d")).select("part", "d.key", "d.extra"))
        level = level.select("part", "n", "state.open.*")
        most = -(-most // fan_in)
    return level.drop("n"), closed


def rounded(items: DataFrame, seed: int, fan_in: int = FAN_IN) -> DataFrame:
    """Round each of ``items`` (source, key, mass above 0, p between 0 and 1): source, key, extra.

    Documents of like size meet first: a long one can hardly be filled from
    short ones, and would stay open to the end.
    """
    like = items.select(F.struct("source", F.floor(F.log2("mass")).alias("octave")).alias("part"), "key", "mass", "p")
    left, closed = reduced(like, seed, fan_in)
    last, more = reduced(left.withColumn("part", F.struct("part.source", F.lit(-1).cast("long").alias("octave"))), seed + 1000, fan_in)
    out = last.select("part", "key", (uniform(seed, F.col("key")) < F.col("p")).alias("extra"))
    for part in closed + more:
        out = out.union(part)
    return out.select("part.source", "key", "extra")


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = CYCLE, share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each row of ``docs``: ``id``, source, size, source_size, target, copies.

    The expected copies of a document are its source's target over the
    source's size; ``copies`` is that number rounded up or down.  Rows that
    repeat id, source and size are one document and taken alike.  A document
    without words has size 0 and no copies.  The result depends on the rows
    and ``seed``, not on how they are spread over files or tasks.
    """
    rows = stage(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    targets = stage(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    wanted = rows.where("size > 0").groupBy("id", "source", "size").agg(F.count("*").alias("rows")).join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    items = wanted.select("source", F.struct("id", "size").alias("key"), (F.col("size") * F.col("rows")).cast("double").alias("mass"), (rate - F.floor(rate)).alias("p")).where("p > 0")
    extra = rounded(items, seed).where("extra").select(F.col("source").alias("s"), F.col("key.id").alias("i"), F.col("key.size").alias("z"), F.lit(1).alias("extra"))
    known = rows.join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")), "left")
    found = known.join(extra, F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i")) & (F.col("size") == F.col("z")), "left")
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.coalesce(F.col("extra"), F.lit(0))).otherwise(0).cast("int")
    return found.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it, columns unchanged."""
    i, s, z, copies, size, turn = fresh(docs, "i", "s", "z", "copies", "size", "turn")
    taken = mix(docs, id, text, source, **options).where("copies > 0").select(F.col(id).alias(i), F.col(source).alias(s), F.col("size").alias(z), F.col("copies").alias(copies)).distinct()
    sized = docs.withColumn(size, word_count(F.col(text)))
    met = sized.join(taken, F.col(id).eqNullSafe(F.col(i)) & F.col(source).eqNullSafe(F.col(s)) & (F.col(size) == F.col(z)))
    return met.withColumn(turn, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(docs.columns)
