"""Passages that occur more than once in a corpus, found by windows of words.

Every run of ``window`` words gets a Rabin-Karp hash; hashes are counted in
Spark, and the repeated windows of a text merge into the longest intervals
to remove.  A window can only repeat if its anchor does: the phrase of
``PHRASE`` words with the smallest hash inside it, which is the same wherever
the window stands.  Anchors are few (about one in fifteen words), so they
are counted first, and only windows whose anchor repeats are shuffled.

Hashes have 64 bits: among ``n`` windows, one is taken for another by chance
with probability ``n / 2**64``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.llm.staging import fresh, stage
from requestflow.llm.words import Words, batches, windows, words

WINDOW = 35
PHRASE = 8


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` neighbours."""
    part, reach = values, 1
    while 2 * reach <= width:
        part = best(part[:-reach], part[reach:])
        reach *= 2
    rest = width - reach
    return best(part[: len(part) - rest], part[rest:]) if rest else part


def anchored(w: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrase hash at every word, and the smallest one of every window; 0 where a window leaves its text."""
    if len(w.hashes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at, text = windows(w.hashes, phrase), w.text
    least = sliding(np.minimum, at, window - phrase + 1)
    return at, np.where(text[: len(least)] == text[window - 1 :], least, np.uint64(0))


def anchor_lists(w: Words, window: int, phrase: int) -> pa.Array:
    """For each text, the hashes of all phrases that are the smallest of some window: one entry for each place."""
    at, least = anchored(w, window, phrase)
    if not len(least):
        return pa.array([[]] * (len(w.bounds) - 1), pa.list_(pa.int64()))
    width = window - phrase + 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == at)
    return pa.ListArray.from_arrays(np.searchsorted(chosen, w.bounds).astype(np.int32), at[chosen].view(np.int64))


def intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The longest intervals of words that windows at ``starts`` cover."""
    starts = np.unique(starts)
    first = np.flatnonzero(np.diff(starts, prepend=-window - 1) > window)
    last = np.append(first[1:], len(starts)) - 1
    return [(int(starts[a]), int(starts[b]) + window) for a, b in zip(first, last)]


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``docs`` without the words that lie in a repeated window of words.

    ``text`` becomes the kept words joined by one space; n_words and
    n_removed follow, and replace columns of these names.  A window repeats if
    the same words start at any other place of the table, its own text
    included.  All windows are judged on the input.  A null text has no words
    and becomes empty, texts shorter than a window lose nothing, and repeated
    rows lose all words if they fill a window.
    """
    docs = docs.drop("n_words", "n_removed")
    key, copies, found, starts = fresh(docs, "key", "copies", "found", "starts")
    kept_columns = docs.columns
    keyed = docs.withColumn(key, F.xxhash64(text))

    def list_anchors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            yield pa.record_batch({"key": batch.column("key"), "anchors": anchor_lists(words(batch.column("text")), window, phrase)})

    read = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    by_text = stage(read.mapInArrow(list_anchors, "key long, anchors array<long>").groupBy("key").agg(F.count("*").alias("copies"), F.first("anchors").alias("anchors")), "anchors")
    places = by_text.select("key", "copies", F.explode("anchors").alias("anchor"))
    again = places.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    known = places.join(again, "anchor", "left_semi").groupBy("key").agg(F.first("copies").alias(copies), F.collect_set("anchor").alias(found)).withColumnRenamed("key", key)

    def list_windows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, text):
            keys, several = batch.column(key).to_numpy(), batch.column(copies).to_numpy() > 1
            once = np.zeros(len(keys), bool)
            once[np.unique(keys, return_index=True)[1]] = True  # copies of a text lie together: one speaks for all
            w = words(batch.column(text))
            _, least = anchored(w, window, phrase)
            wanted = np.flatnonzero((least > 0) & np.isin(least, batch.column(found).flatten().to_numpy().view(np.uint64)) & once[w.text[: len(least)]])
            where = w.text[wanted]
            place = np.where(several[where], -1, wanted - w.bounds[where])
            yield pa.record_batch({"window": windows(w.hashes, window)[wanted].view(np.int64), "key": keys[where], "start": place.astype(np.int32)})

    seen = keyed.join(known, key).mapInArrow(list_windows, "window long, key long, start int")
    repeated = seen.groupBy("window").agg(F.count("*").alias("n"), F.min("start").alias("least")).where("n > 1 or least < 0").select("window")
    covered = seen.where("start >= 0").join(repeated, "window", "left_semi").groupBy("key").agg(F.collect_list("start").alias(starts)).withColumnRenamed("key", key)
    whole = by_text.where("copies > 1").select(F.col("key").alias(key), F.lit(True).alias(copies))

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, text):
            out, n, removed = [], [], []
            for t, at, all_words in zip(batch.column(text), batch.column(starts), batch.column(copies)):
                kept = (t.as_buffer().to_pybytes() if t.is_valid else b"").split()
                n.append(len(kept))
                if all_words.is_valid and len(kept) >= window:
                    kept = []
                elif at.is_valid:
                    keep = np.ones(len(kept), bool)
                    for a, b in intervals(at.values.to_numpy(), window):
                        keep[a:b] = False
                    kept = list(compress(kept, keep.tolist()))
                removed.append(n[-1] - len(kept))
                out.append(b" ".join(kept))
            columns = {c: pa.array(out, pa.binary()).cast(pa.string()) if c == text else batch.column(c) for c in kept_columns}
            yield pa.record_batch({**columns, "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return keyed.join(covered, key, "left").join(whole, key, "left").mapInArrow(cut, schema)
