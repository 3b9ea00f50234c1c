"""Near-duplicate documents: a Jaccard join on word n-grams by grouped prefixes.

All n-grams have one order, rare ones first.  Two sets that share 80 % of
their union must share an n-gram among the first fifth of each, the prefix.
Texts with equal sets are one class, and classes with equal prefixes and
sizes one group; only groups are joined on the n-grams of their prefixes.
Sizes, positions and the number of shared prefix n-grams rule out most pairs
of groups.  The others are expanded to their members, whose whole sets are
compared.

A large set of near copies shares nearly all its n-grams, and comparing all
its pairs would take quadratic work.  So each n-gram first links its groups
to one hub, the group with the fewest rarer n-grams; the documents that are
connected then need no comparison among each other.  A second pass compares
whatever shares an n-gram across components, so no component is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.llm.components import components
from requestflow.llm.staging import fresh, stage
from requestflow.llm.words import batches, mix, windows, words

N = 5
PERCENT = 80
COMMON = 1 << 17
SPREAD = 64
_BLOCK = 1 << 22
_TOP = np.uint64(1 << 63)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct ``n``-grams of each text by hash, A-Z as a-z; a shorter text is one n-gram, one without words has none."""
    w = words(texts, lower=True)
    counts, grams = w.counts, windows(w.hashes, n)
    short = {c: windows(w.hashes, c) ^ mix(np.full(1, c, np.uint64)) for c in range(1, n) if (counts == c).any()}
    return [np.unique(grams[a : a + c - n + 1]) if c >= n else short[c][a : a + 1] if c else grams[:0] for a, c in zip(w.bounds.tolist(), counts.tolist())]


def ordered(grams: np.ndarray, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """N-grams as sorted keys: rare ones by hash, then those in ``common`` (sorted) by ``rank``."""
    keys = grams >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        keys = np.where(common[at] == grams, rank[at] | _TOP, keys)
    return np.sort(keys)


def needed(n: Column, m: Column, percent: int) -> Column:
    """The smallest overlap of sets of ``n`` and ``m`` members that share ``percent`` of their union."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent))


def common_ngrams(texts: DataFrame, n: int, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` n-grams with the most documents, sorted, and the place of each in that order, rarest first.

    Blocks of documents report the n-grams that they hold twice or more.
    This only sets the order of n-grams; any order finds the same links.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            grams, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"gram": grams[times > 1].view(np.int64), "n": times[times > 1]})

        for batch in batches(rows, "text"):
            held += ngram_sets(batch.column("text"), n)
            size += sum(map(len, held[-batch.num_rows :]))
            if size > _BLOCK:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    counted = stage(texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "counts")
    # The driver gets only what passes the cutoff: the lowest level of n, in steps of 1/16 octave, that few enough n-grams reach.
    level = F.floor(16 * F.log2("n"))
    reached, cutoff = 0, 1 << 20
    for r in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        reached += r["count"]
        if reached > most:
            break
        cutoff = r.level
    top = counted.where(level >= cutoff).toPandas().sort_values(["n", "gram"], ascending=[False, True])
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], (len(grams) - order).astype(np.uint64)


def profiles(texts: DataFrame, n: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """A stored row per row of ``texts``: id, key of its text, size, set, part (its group), last and prefix.

    ``set`` and ``part`` are 64-bit hashes.  The prefix is given once for
    each group and block of documents, so copies don't repeat it.
    """

    def profile(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            size, sets, parts, last, prefixes, told = [], [], [], [], [], set()
            for grams in ngram_sets(batch.column("text"), n):
                keys, c = ordered(grams, *common), len(grams)
                prefix = keys[: c - (percent * c + 99) // 100 + 1] if c else keys
                whole, part = (int(mix(np.array([mix(x).sum() + np.uint64(c)], np.uint64))[0].view(np.int64)) for x in (keys, prefix))
                size.append(c)
                sets.append(whole)
                parts.append(part)
                last.append(int(prefix[-1:].view(np.int64)[0]) if c else 0)
                prefixes.append(prefix.view(np.int64) if c and part not in told else None)
                told.add(part)
            yield pa.record_batch({"id": batch.column("id"), "key": batch.column("key"), "size": pa.array(size, pa.int64()), "set": pa.array(sets, pa.int64()), "part": pa.array(parts, pa.int64()), "last": pa.array(last, pa.int64()), "prefix": pa.array(prefixes, pa.list_(pa.int64()))})

    kind = texts.schema["id"].dataType.simpleString()
    return stage(texts.mapInArrow(profile, f"id {kind}, key long, size long, set long, part long, last long, prefix array<long>"), "profiles")


def shared_places(rows: DataFrame, mixed: DataFrame) -> DataFrame:
    """Where groups share prefix n-grams: gram, part, size, place, and the hub of the gram with its size and place.

    A group in ``mixed`` (part) has several sets, which share its n-grams
    among each other, so these stay even if no other group holds them.
    A common n-gram (a negative key) is spread over ``SPREAD`` tasks, each
    with a hub of its own; one of these becomes the hub of all.
    """
    places = rows.where("prefix is not null").select("part", "size", F.posexplode("prefix").alias("place", "gram"))
    spread = F.when(F.col("gram") < 0, F.pmod("part", F.lit(SPREAD))).otherwise(0).cast("int")
    near = Window.partitionBy("gram", "spread").orderBy("place", "part")
    hub = F.struct("place", "part", "size")
    all_ = near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = places.withColumn("spread", spread).withColumn("hub", F.first(hub).over(near)).withColumn("last", F.last("part").over(all_)).withColumn("before", F.lag("part").over(near))
    # Every block of documents tells the prefixes of its groups; a group told before stands right before itself.
    found = found.where("before is null or before != part")
    # At most 2**20 rows whatever the input, so safe to broadcast; a group that only shares a slot stays too, which costs space but no links.
    slot = F.pmod("part", F.lit(1 << 20)).alias("slot")
    flagged = found.withColumn("slot", slot).join(F.broadcast(mixed.select(slot, F.lit(True).alias("mixed")).distinct()), "slot", "left")
    several = stage(flagged.where("gram < 0 or hub.part != last or mixed").select("gram", "part", "size", "place", "hub"), "places")
    hubs = stage(several.where("gram < 0").groupBy("gram").agg(F.min("hub").alias("first")), "hubs")
    return several.join(hubs, "gram", "left").withColumn("hub", F.coalesce("first", "hub")).drop("first")


def reachable(n: Column, i: Column, m: Column, j: Column, percent: int) -> Column:
    """Whether sets whose first shared n-gram stands at places ``i`` and ``j`` can overlap enough."""
    return F.least(n - i, m - j) >= needed(n, m, percent)


def close(pairs: DataFrame, places: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of groups whose prefixes share enough n-grams.

    The prefix that ends first lies wholly within the range of the other, so
    what it doesn't share is missing from the other's set.
    """
    of = places.select("part", "gram")
    both = pairs.join(of.withColumnRenamed("part", "a"), "a").join(of.withColumnRenamed("part", "b"), ["b", "gram"]).groupBy("a", "b").agg(F.countDistinct("gram").alias("shared"))
    side = lambda x: groups.select(F.col("part").alias(x), F.struct("size", "last", "length").alias(f"of_{x}"))
    met = both.join(side("a"), "a").join(side("b"), "b")
    unsigned = lambda x: F.col(x).bitwiseXOR(F.lit(-(2**63)))
    first = F.when(unsigned("of_a.last") <= unsigned("of_b.last"), F.col("of_a")).otherwise(F.col("of_b"))
    same = F.col("a") == F.col("b")
    return met.where(same | (first["size"] - first["length"] + F.col("shared") >= needed(F.col("of_a.size"), F.col("of_b.size"), percent))).select(pairs.columns)


def verified(pairs: DataFrame, texts: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """A stored table of those of ``pairs`` (a, b) of sets that share ``percent`` of their union."""
    pairs = stage(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    one = F.min(F.struct("key", F.xxhash64("id", "key").alias("row"))).alias("one")
    wanted = stage(rows.select("set", "key", "id").join(wanted, "set", "left_semi").groupBy("set").agg(one).select("set", "one.*"), "wanted")

    def read(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(batches_, "text"):
            names = batch.column("set").to_numpy()
            batch = batch.take(pa.array(np.unique(names, return_index=True)[1]))
            yield pa.record_batch({"set": batch.column("set"), "grams": pa.array([x.view(np.int64) for x in ngram_sets(batch.column("text"), n)], pa.list_(pa.int64()))})

    # At most 2**20 rows whatever the input, so safe to broadcast: neither texts that no pair asks for nor their copies are shuffled.
    slot = lambda row: F.pmod(row, F.lit(1 << 20)).alias("slot")
    asked = texts.select("key", "text", slot(F.xxhash64("id", "key"))).join(F.broadcast(wanted.select(slot(F.col("row"))).distinct()), "slot", "left_semi")
    sets = stage(asked.join(wanted.drop("row").hint("merge"), "key").select("set", "text").mapInArrow(read, "set long, grams array<long>").groupBy("set").agg(F.first("grams").alias("grams")), "sets")

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda k, v: sets.select(F.col("set").alias(k), F.col("grams").alias(v))
    return stage(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "links")


def linked(docs: DataFrame, id: str, text: str, n: int, percent: int) -> DataFrame:
    """id, key (a hash of the text), size and component of every row of ``docs``; links join components."""
    texts = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    rows = profiles(texts, n, percent, common_ngrams(texts, n))
    classes = stage(rows.where("size > 0").select("part", "set", "size", "last").distinct(), "classes")
    length = F.col("size") - F.ceil(F.lit(percent) * F.col("size") / 100) + 1
    groups = stage(classes.groupBy("part").agg(F.min("set").alias("first"), F.first("size").alias("size"), F.first("last").alias("last")).withColumn("length", length), "groups")
    mixed = classes.groupBy("part").agg(F.min("set").alias("least"), F.max("set").alias("most")).where("least != most")
    places = stage(shared_places(rows, mixed), "shared")

    near = places.where("part != hub.part").where(reachable(F.col("size"), F.col("place"), F.col("hub.size"), F.col("hub.place"), percent))
    near = close(near.select(F.col("hub.part").alias("a"), F.col("part").alias("b")).distinct(), places, groups, percent)
    heads = groups.select(F.col("part").alias("a"), F.col("first"))
    members = classes.select(F.col("part").alias("b"), "set")
    spokes = near.join(heads, "a").join(members, "b").select(F.col("first").alias("a"), F.col("set").alias("b"))
    within = members.join(heads.withColumnRenamed("a", "b"), "b").select(F.col("first").alias("a"), F.col("set").alias("b"))
    links = verified(spokes.union(within), texts, rows, n, percent)
    joined = components(links)

    own = F.coalesce("component", "set")
    cells = stage(classes.join(joined.withColumnRenamed("node", "set"), "set", "left").select("part", "set", own.alias("component")), "cells")
    parts = cells.select("part", "component").distinct()
    main = groups.join(cells, ["part"]).where("set = first").select(F.col("part").alias("hub_part"), F.col("component").alias("main"))
    held = places.withColumn("hub_part", F.col("hub.part")).join(parts, "part").join(main, "hub_part").select("gram", "part", "size", "place", "component", "main")
    held = stage(held, "held")
    x, y = held.where("component != main").alias("x"), held.alias("y")
    other = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.main")) | (F.col("x.component") < F.col("y.component")))
    across = x.join(y, (F.col("x.gram") == F.col("y.gram")) & other & reachable(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"), percent))
    left = across.select(F.col("x.part").alias("a"), F.col("y.part").alias("b"), F.col("x.component").alias("p"), F.col("y.component").alias("q")).distinct()
    left = close(left.select("a", "b").distinct(), places, groups, percent).join(left, ["a", "b"])
    cell = lambda part, component, name: cells.select(F.col("part").alias(part), F.col("component").alias(component), F.col("set").alias(name))
    expanded = left.join(cell("a", "p", "s"), ["a", "p"]).join(cell("b", "q", "t"), ["b", "q"]).select(F.col("s").alias("a"), F.col("t").alias("b"))
    more = verified(expanded, texts, rows, n, percent)
    joined = components(links.union(more)).withColumnRenamed("node", "set")

    return rows.select("id", "key", "size", "set").join(joined, "set", "left").select("id", "key", "size", own.alias("component"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = N, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``id``, n_shingles, component_id.

    Two texts link when the distinct ``n``-grams of their words, A-Z as a-z,
    share ``percent`` of their union.  component_id is the smallest id that
    links reach, the row's own included.  Texts without words, null ones
    among them, link with nothing; rows that repeat an id count as one more
    copy, and a null id is passed over when others are there.
    """
    found = linked(docs, id, text, n, percent)
    least = found.where("size > 0").groupBy("component").agg(F.min("id").alias("least")).hint("rebalance")
    smallest = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id"))
    return found.join(least, "component", "left").select(F.col("id").alias(id), F.col("size").alias("n_shingles"), smallest.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = N, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of ``near_duplicates``, the one with the smallest id, columns unchanged.

    Texts without words all stay.
    """
    key, first, turn = fresh(docs, "key", "first", "turn")
    found = linked(docs, id, text, n, percent)
    chosen = found.where("size > 0").groupBy("component").agg(F.min_by(F.struct("id", "key"), F.struct(F.col("id").isNull(), "id", "key")).alias("c")).select("c.*")
    kept = stage(chosen.union(found.where("size = 0").select("id", "key").distinct()), "kept").select(F.col("key").alias(key), F.col("id").alias(first))
    keyed = docs.withColumn(key, F.xxhash64(text)).join(kept, key).where(F.col(id).eqNullSafe(F.col(first)))
    once = Window.partitionBy(key, first).orderBy(key)
    return keyed.withColumn(turn, F.row_number().over(once)).where(F.col(turn) == 1).select(docs.columns)
