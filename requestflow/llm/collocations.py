"""Phrases whose words stand together more often than by chance.

Prefix polynomials hash every run of words of a block of texts, Rabin-Karp
style, and Spark adds up how often each fingerprint occurs.  Most runs are
rare, so counting goes in rounds: first single words, then pairs of frequent
words, then longer runs made of frequent pairs.  Between rounds, the frequent
fingerprints are kept as a bitmap of bounded size, which lets some rare ones
through but never loses a frequent one.

The last pass reads only what the bitmap lets through.  Each block keeps a
pointer to one occurrence of each fingerprint and compares the text of all
others with it, so two phrases with one fingerprint are told apart.  Only
these phrases become text, and their final counts are those of texts, not of
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.llm.staging import stage
from requestflow.llm.words import BLOCK, Words, batches, byte_table, mix, raw, windows, words

LONGEST = 5
LEAST = 100
TOP = 2_000
UNKNOWN = "und"
SPREAD = 256
#: Bits for each frequent fingerprint, and at most as many in all (32 MB).
BITS, MOST_BITS = 64, 1 << 28
_ENDS = b".,;:!?\n\v\f\r"
_BREAKS, _END = byte_table(b" \t" + _ENDS), byte_table(_ENDS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BUCKET = 1 << 15


class Bitmap:
    """A set of 64-bit fingerprints that may hold more than was put in."""

    def __init__(self, packed: np.ndarray):
        self.packed, self.shift = packed, np.uint64(64 - int(8 * len(packed)).bit_length() + 1)

    def holds(self, grams: np.ndarray) -> np.ndarray:
        slot = grams >> self.shift
        return (self.packed[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bitmap(grams: DataFrame) -> Bitmap:
    """The column gram of a stored table as a bitmap, put together by Spark."""
    bits = min(MOST_BITS, max(_BUCKET, 1 << (BITS * grams.count()).bit_length()))
    slot = F.shiftrightunsigned("gram", 64 - bits.bit_length() + 1) + 1
    rows = grams.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    packed = np.zeros((bits // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, part in zip(rows["bucket"].to_pylist(), rows["bits"]):
        packed[bucket - 1] = np.frombuffer(part.as_buffer(), np.uint8)
    return Bitmap(packed.ravel())


class Block:
    """The words of a block of texts; a phrase never reaches from one piece of text into the next."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, _ = raw(batch.column("text"))
        self.words: Words = words(batch.column("text"), lower=True, breaks=_BREAKS)
        self.piece = np.concatenate([[0], np.cumsum(_END[self.data])])[self.words.start] + self.words.text
        self.salt = batch.column("salt").to_numpy().view(np.uint64)[self.words.text]

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``n`` words, which differ by language, and whether each lies in one piece."""
        grams = mix(windows(self.words.hashes, n) ^ (self.salt[: max(len(self.salt) - n + 1, 0)] + np.uint64(n)))
        return grams, self.piece[: len(grams)] == self.piece[len(self.piece) - len(grams) :]


def frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, part: int = 1, known: Bitmap | None = None) -> DataFrame:
    """A stored table of the fingerprints (gram) of runs of ``sizes`` words that occur ``least`` times.

    Only runs whose parts of ``part`` words are all ``known`` are counted;
    others can't be frequent.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text", BLOCK):
            block, found = Block(batch), []
            if known:
                grams, inside = block.phrases(part)
                good = inside & known.holds(grams)
            for n in sizes:
                grams, inside = block.phrases(n)
                for i in range(n - part + 1 if known else 0):
                    inside = inside & good[i : i + len(grams)]
                found.append(grams[inside])
            grams, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch({"gram": grams.view(np.int64), "n": times})

    return stage(texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("gram"), "frequent")


def phrase_counts(texts: DataFrame, longest: int, known: Bitmap) -> DataFrame:
    """lang, size, phrase and n of every run of up to ``longest`` words whose fingerprint is ``known``.

    The empty phrase, of size 0, occurs at every word.
    """

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text", BLOCK):
            block = Block(batch)
            w, langs = block.words, batch.column("lang")
            # Lower-cased words with one space after each: a phrase is one range of bytes.
            length = w.end - w.start
            begin = np.cumsum(length + 1) - length - 1
            line = np.full(int((length + 1).sum()), 32, np.uint8)
            at = np.arange(length.sum())
            before = np.cumsum(length) - length
            line[np.repeat(begin - before, length) + at] = _LOWER[block.data[np.repeat(w.start - before, length) + at]]
            owner, sizes, phrases, counts = [], [], [], []

            def tell(first: np.ndarray, n: int, times: np.ndarray) -> None:
                last = first + n - 1
                owner.append(w.text[first])
                sizes.append(np.full(len(first), n))
                phrases.extend(line[a:b].tobytes() for a, b in zip(begin[first].tolist(), (begin[last] + length[last]).tolist()))
                counts.append(times)

            for n in range(1, longest + 1):
                grams, inside = block.phrases(n)
                place = np.flatnonzero(inside)
                place = place[known.holds(grams[place])]
                if not len(place):
                    continue
                _, pointer, which, times = np.unique(grams[place], return_index=True, return_inverse=True, return_counts=True)
                pointer = place[pointer]
                same = same_text(line, begin[place], begin[place + n - 1] + length[place + n - 1] + 1, begin[pointer[which]])
                odd = place[~same]
                times -= np.bincount(which[~same], minlength=len(times))
                tell(pointer, n, times)
                tell(odd, n, np.ones(len(odd), np.int64))
            total = np.bincount(w.text, minlength=batch.num_rows)
            owner.append(np.flatnonzero(total))
            sizes.append(np.zeros(len(owner[-1]), np.int64))
            phrases.extend([b""] * len(owner[-1]))
            counts.append(total[total > 0])
            whole = lambda x, kind: pa.array(np.concatenate(x).astype(kind))
            yield pa.record_batch({"lang": langs.take(whole(owner, np.int64)), "size": whole(sizes, np.int32), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": whole(counts, np.int64)})

    return texts.mapInArrow(read, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def same_text(line: np.ndarray, begin: np.ndarray, end: np.ndarray, pointer: np.ndarray) -> np.ndarray:
    """Whether each range of bytes, the space after its last word included, is repeated at its ``pointer``."""
    size = end - begin
    before = np.cumsum(size) - size
    at = np.arange(size.sum())
    there = np.minimum(np.repeat(pointer - before, size) + at, len(line) - 1)
    return np.add.reduceat(line[np.repeat(begin - before, size) + at] != line[there], before) == 0


def cut_scores(phrases: DataFrame) -> DataFrame:
    """The candidates, phrases of 2 words and more, with n, l, r and score of their lowest-scoring cut."""
    cuts = phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.posexplode(F.expr("transform(sequence(1, size - 1), k -> struct(substring_index(phrase, ' ', k) AS first, substring_index(phrase, ' ', k - size) AS rest))")).alias("cut", "parts")).select("*", "parts.first", "parts.rest").drop("parts")
    part = lambda name, count: phrases.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    total = phrases.where("size = 0").select("lang", "n")
    # A language may hold most phrases, so its total is repeated and they are spread over the copies.
    spread = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).cast("int")
    total = total.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    met = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn("spread", spread).join(total, ["lang", "spread"])
    scored = met.withColumn("score", F.expr("(1000 * CAST(a AS decimal(38,0)) * n) div (CAST(l AS decimal(38,0)) * r)"))
    low = F.min(F.struct("score", "cut", "l", "r", "n")).alias("low")
    return scored.groupBy("lang", "size", "phrase", "a").agg(low).select("lang", "size", "phrase", "a", "low.l", "low.r", "low.n", "low.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words, lower-cased (A-Z) and joined by one
    space, without a punctuation mark or line break inside, and occurs ``a``
    times, at least ``least``.  Cut in two parts, which occur ``l`` and ``r``
    times among ``n`` words, it scores 1000 times a * n / (l * r), rounded
    down; the lowest-scoring cut counts.  Phrases that only occur within one
    longer phrase are left out.  Equal scores rank by ``a``, then by phrase.

    A null language is ``und``.  Null and empty texts have no words, and
    repeated rows count each time.
    """
    name = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(name.alias("lang"), F.xxhash64(name).alias("salt"), F.col(text).alias("text"))
    single = frequent(texts, (1,), least)
    pairs = frequent(texts, (2,), least, 1, bitmap(single))
    grams = single.union(pairs)
    if longest > 2:
        grams = grams.union(frequent(texts, tuple(range(3, longest + 1)), least, 2, bitmap(pairs)))
    phrases = stage(phrase_counts(texts, longest, bitmap(grams)).where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")

    # What lies inside a longer phrase of equal count also lies inside one that is longer by one word.
    inner = phrases.where("size > 2").select("lang", F.col("n").alias("a"), F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    kept = cut_scores(phrases).join(inner, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
