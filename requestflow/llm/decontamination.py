"""Passages of a benchmark in training texts, found by suffix arrays.

Every block of documents is a shard.  Its words are put in a suffix array,
and every suffix of every benchmark item is looked up there by binary search.
That gives the longest verbatim matches and where they are; documents that
hold one can then be removed.  A shard never leaves its task: there is no
shuffle, and copies of a text are no heavier than other texts.

A match can only lie where a few neighbouring words of it occur, so words
outside any such run are cut away before the array is built.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from requestflow.llm.query_set import parts
from requestflow.llm.staging import fresh
from requestflow.llm.words import BLOCK, SYMBOLS, Words, slices, windows, words

WINDOW = 10
PROBE = 4
MATCH = StructType([StructField("item", StringType()), StructField("start", IntegerType()), StructField("length", IntegerType())])
FOUND = StructType([StructField("n_words", LongType()), StructField("matches", ArrayType(MATCH))])


class Suffixes:
    """The benchmark suffixes to look up: where each begins in ``words`` and how many of its words must match."""

    def __init__(self, items: pa.Table, window: int):
        w = words(items["text"], lower=True, breaks=SYMBOLS)
        self.names = items["id"].cast(pa.string()).combine_chunks()
        self.vocabulary, ranks = np.unique(w.hashes, return_inverse=True)
        self.words = np.append(ranks + 1, -1)
        counts = w.counts[w.text]
        left = w.bounds[w.text + 1] - np.arange(len(w.text))
        self.begin = np.flatnonzero((left >= window) | (left == counts))
        self.need = np.minimum(window, left[self.begin])
        self.item = w.text[self.begin]
        self.first = self.begin == w.bounds[self.item]
        self.until = w.bounds[self.item + 1]
        self.longest = int(w.counts.max(initial=0))
        self.probes = {n: self.runs(w, counts, n) for n in range(1, PROBE + 1) if ((counts == n) | (n == PROBE) & (counts > n)).any()}

    @staticmethod
    def runs(w: Words, counts: np.ndarray, n: int) -> np.ndarray:
        """Hashes of all ``n`` neighbouring words of the items with ``n`` words, or at least ``PROBE``."""
        first = np.arange(len(counts) - n + 1)
        return np.unique(windows(w.hashes, n)[(w.text[first] == w.text[first + n - 1]) & (np.minimum(counts[first], PROBE) == n)])


def suffix_array(sequence: np.ndarray, longest: int) -> np.ndarray:
    """The suffixes of ``sequence`` in order of their first ``longest`` members, by prefix doubling."""
    _, rank = np.unique(sequence, return_inverse=True)
    order, reach, n = np.argsort(rank, kind="stable"), 1, len(sequence)
    while reach < longest:
        key = (rank + 1) * (n + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        step = np.append(0, np.diff(key[order]) > 0).cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = step
        reach *= 2
        if step[-1] == n - 1:
            break
    return order


def bound(sequence: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, at: int, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in each range of suffixes for the first whose member ``at`` is ``wanted`` or more (``after``: more)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = sequence[np.minimum(order[np.minimum(middle, len(order) - 1)] + at, len(sequence) - 1)]
        right = open_ & ((value <= wanted) if after else (value < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def matches(texts: pa.Array, asked: Suffixes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words of each text; and text, item, start and length of each longest match."""
    w = words(texts, lower=True, breaks=SYMBOLS)
    text, near = w.text, np.zeros(len(w.hashes) + PROBE, np.int64)
    for n, known in asked.probes.items():
        got = windows(w.hashes, n)
        at = np.flatnonzero((known[np.minimum(np.searchsorted(known, got), len(known) - 1)] == got) & (text[: len(got)] == text[len(text) - len(got) :]))
        near[at] += 1
        near[at + n] -= 1
    place = np.flatnonzero(near.cumsum()[: len(text)] > 0)
    if not len(place):
        return w.counts, [np.zeros(0, np.int64)] * 4
    # Runs of neighbouring words, each after a 0, which no item holds.
    run = np.append(True, (np.diff(place) > 1) | (np.diff(text[place]) > 0)).cumsum()
    sequence, origin = np.zeros(len(place) + run[-1] + 1, np.int64), np.zeros(len(place) + run[-1] + 1, np.int64)
    sequence[np.arange(len(place)) + run] = np.searchsorted(asked.vocabulary, w.hashes[place]) + 1
    origin[np.arange(len(place)) + run] = place
    order = suffix_array(sequence, asked.longest)

    low, high = np.zeros(len(asked.begin), np.int64), np.full(len(asked.begin), len(order))
    for at in range(int(asked.need.max())):
        alive = np.flatnonzero((low < high) & (at < asked.need))
        wanted = asked.words[asked.begin[alive] + at]
        first = bound(sequence, order, low[alive], high[alive], at, wanted, False)
        low[alive], high[alive] = first, bound(sequence, order, first, high[alive], at, wanted, True)
    out = []
    hit = np.flatnonzero(low < high)
    for some in slices((high - low)[hit], BLOCK):
        q, size = hit[some], (high - low)[hit[some]]
        q = np.repeat(q, size)
        p = order[np.repeat(low[hit[some]] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        # The longest match begins where the words before differ.
        begins = asked.first[q] | (sequence[p - 1] != asked.words[asked.begin[q] - 1])
        q, p = q[begins], p[begins]
        length, going = asked.need[q].copy(), np.arange(len(q))
        while len(going):
            next_ = asked.begin[q[going]] + length[going]
            going = going[(next_ < asked.until[q[going]]) & (sequence[np.minimum(p[going] + length[going], len(sequence) - 1)] == asked.words[next_])]
            length[going] += 1
        start = origin[p]
        out.append([text[start], asked.item[q], start - w.bounds[text[start]], length])
    return w.counts, [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4


def verbatim_matches(items: pa.Table, window: int) -> Callable[[Column], Column]:
    """A column function: the number of words of a text, and its longest matches with ``items``."""
    asked = Suffixes(items, window)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        texts, out = pc.fill_null(texts, ""), []
        for part in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), 2 * BLOCK):
            counts, (text, item, start, length) = matches(texts[part], asked)
            order = np.lexsort((item, start, text))
            rows = pa.StructArray.from_arrays([asked.names.take(pa.array(item[order])), pa.array(start[order].astype(np.int32)), pa.array(length[order].astype(np.int32))], ["item", "start", "length"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(counts) + 1)).astype(np.int32)), rows)
            out.append(pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), lists], ["n_words", "matches"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())])))]))

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words and matches, which replace columns of these names.

    A match (item, start, length, counted in words) is a longest run of words
    that a document shares with a benchmark item, if it has ``window`` words
    or is the whole of a shorter item.  A word is a run of letters, digits
    and characters outside ASCII, A-Z as a-z.  Null and empty texts have no
    words and match nothing; rows that repeat an item are one item, and one
    without an id gives matches whose item is null.
    """
    (found,) = fresh(docs, "found")
    out, lists = docs, []
    for i, part in enumerate(parts(benchmark, item, item_text)):
        out = out.withColumn(f"{found}{i}", verbatim_matches(part, window)(F.col(text)))
        lists.append(f"{found}{i}")
    all_ = F.array_distinct(F.concat(*[F.col(f"{x}.matches") for x in lists]))
    return out.withColumns({"n_words": F.col(f"{lists[0]}.n_words"), "matches": all_}).drop(*lists)


def words_hit(matches: Column) -> Column:
    """The number of words inside any of ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"), (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n"))
    return F.aggregate(spans, start, step, lambda s: s["n"])


def items_hit(matches: Column) -> Column:
    """The ids of the items among ``matches``, as sorted strings."""
    return F.array_sort(F.array_compact(F.array_distinct(F.transform(matches, lambda m: m["item"]))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without any match with ``benchmark``, columns unchanged."""
    (row,) = fresh(docs, "row")
    packed = docs.select(F.struct(*docs.columns).alias(row), F.col(text).alias("text"))
    return find_leaks(packed, benchmark, "text", **options).where(F.size("matches") == 0).select(f"{row}.*")
