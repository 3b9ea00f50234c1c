"""The language of each word and text, by a linear-chain conditional random field.

A word's own evidence comes from hashed features: its letters' n-grams, the
same at its beginning and end (affixes), and the word itself (lexicon).
Learned transitions say how likely the next word changes language, and
forward-backward turns both into probabilities for every word, so a quoted
foreign line doesn't decide a text.
"""

from __future__ import annotations

import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from requestflow.llm.staging import fresh
from requestflow.llm.words import BLOCK, Words, mix, raw, slices, words

BITS = 17
GRAMS = (1, 2, 3, 4)
CHAIN = 64
#: So many labelled documents of each language are fitted at most, and of each so many runs of so many words, from anywhere in the text.
SAMPLE, RUNS, RUN = 400, 6, 16
UNKNOWN = "und"
#: A longer word, as in scripts without spaces, counts as several.
_WORD = re.compile(r"[^\x20\x09-\x0D]{1,64}")
#: Letters, and a few numbers such as fractions, which ``str.isalpha`` tells apart.
_LETTER = re.compile(r"[^\W\d_]")


class Model(NamedTuple):
    """``weights`` by feature and ``moves`` from one word to the next, as logarithms, for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words at the given bytes, and where each word's features begin.

    Every word is framed by marks, so an n-gram at an edge is an affix.
    """
    size = end - start
    at = np.concatenate([[0], np.cumsum(size + 2)])
    framed = np.full(at[-1], 1, np.uint64)
    inner = np.repeat(start - at[:-1] - 1, size) + (np.arange(size.sum()) + np.repeat(2 * np.arange(len(size)) + 1, size))
    place = np.arange(size.sum()) + np.repeat(2 * np.arange(len(size)) + 1, size)
    letters = data[inner]
    framed[place] = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
    owner = np.repeat(np.arange(len(size)), size + 2)
    found, owners = [], []
    for n in GRAMS:
        if len(framed) >= n:
            gram = np.full(len(framed) - n + 1, n, np.uint64)
            for k in range(n):
                gram = gram * np.uint64(257) + framed[k : k + len(gram)]
            same = owner[: len(gram)] == owner[n - 1 :]
            found.append(gram[same])
            owners.append(owner[: len(gram)][same])
    sums = np.cumsum(framed * (np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(framed)) - at[owner] + 1).astype(np.uint64) | np.uint64(1)))
    found.append(sums[at[1:] - 1] - np.concatenate([[np.uint64(0)], sums[at[1:-1] - 1]]))
    owners.append(np.arange(len(size)))
    order = np.argsort(np.concatenate(owners), kind="stable")
    ids = (mix(np.concatenate(found)) >> np.uint64(64 - BITS)).astype(np.int64)[order]
    return ids, np.searchsorted(np.concatenate(owners)[order], np.arange(len(size)))


def distinct(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """One place of every distinct word, and which of these each word is."""
    _, first, which = np.unique(w.hashes, return_index=True, return_inverse=True)
    return first, which


def chains(bounds: np.ndarray, length: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into runs of at most ``length`` words: the word at each place of each run, and whether there is one."""
    counts = np.diff(bounds)
    runs = -(-counts // length)
    begin = np.repeat(bounds[:-1], runs) + length * (np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs))
    stop = np.minimum(begin + length, np.repeat(bounds[1:], runs))
    place = begin[:, None] + np.arange(length)
    return np.minimum(place, stop[:, None] - 1), place < stop[:, None]


def forward_backward(scores: np.ndarray, held: np.ndarray, moves: np.ndarray, fitting: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities (chain, place, language); when ``fitting``, also the expected moves in sum."""
    own = np.exp(scores - scores.max(2, keepdims=True))
    step, n = np.exp(moves), scores.shape[1]
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
    for t in range(1, n):
        x = ahead[:, t - 1] @ step * own[:, t]
        ahead[:, t] = np.where(held[:, t, None], x / x.sum(1, keepdims=True), ahead[:, t - 1])
    for t in range(n - 2, -1, -1):
        x = (own[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(held[:, t + 1, None], x / x.sum(1, keepdims=True), 1)
    both = ahead * back
    pairs = np.zeros_like(moves)
    for t in range(1, n) if fitting else ():
        x = ahead[:, t - 1, :, None] * step * (own[:, t] * back[:, t])[:, None, :]
        pairs += (x / x.sum((1, 2), keepdims=True))[held[:, t]].sum(0)
    return both / both.sum(2, keepdims=True), pairs


def fit(texts: list[str], labels: list[str], rounds: int = 20, seed: int = 3) -> Model:
    """Fit weights and moves to texts by gradient steps on the likelihood.

    The labels name one language for each text, so the chains are made to
    switch: runs of words from random texts follow one another.
    """
    languages, truth = np.unique(labels, return_inverse=True)
    column = pa.array(texts, pa.large_string())
    (data, _), w = raw(column), words(column)
    rng, runs = np.random.default_rng(seed), []
    for i in rng.permutation(len(texts)):
        cuts = np.arange(w.bounds[i], w.bounds[i + 1], RUN)
        runs += [np.arange(c, min(c + RUN, w.bounds[i + 1])) for c in cuts]
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
    first, which = distinct(w)
    ids, at = word_features(data, w.start[first], w.end[first])
    size, label, n = np.diff(np.append(at, len(ids))), truth[w.text[order]], len(languages)
    place, held = chains(np.append(np.arange(0, len(order), CHAIN), len(order)))
    seen, wanted = which[order][place], np.eye(n)[label[place]] * held[:, :, None]
    weights, moves = np.zeros((1 << BITS, n)), np.zeros((n, n))
    true_moves = np.zeros((n, n))
    np.add.at(true_moves, (label[place[:, :-1]][held[:, 1:]], label[place[:, 1:]][held[:, 1:]]), 1)
    past = np.full_like(weights, 1e-8)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[ids], at)
        p, pairs = forward_backward(scores[seen], held, moves, fitting=True)
        error = (wanted - p * held[:, :, None])[held]
        for k in range(n):
            by_word = np.bincount(seen[held], error[:, k], len(first))
            slope = np.bincount(ids, np.repeat(by_word, size), 1 << BITS) - 0.01 * weights[:, k]
            past[:, k] += slope**2
            weights[:, k] += 0.2 * slope / np.sqrt(past[:, k])
        moves += 2.0 * (true_moves - pairs) / max(1, held.sum()) * n
    return Model(languages.tolist(), weights.astype(np.float32), moves)


def word_languages(model: Model, texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts, and each word's probability of every language."""
    (data, _), w = raw(texts), words(texts)
    if not len(w.hashes) or not model.languages:
        return w, np.zeros((len(w.hashes), len(model.languages)))
    first, which = distinct(w)
    ids, at = word_features(data, w.start[first], w.end[first])
    place, held = chains(w.bounds)
    out = np.empty((len(which), len(model.languages)))
    own = np.add.reduceat(model.weights[ids], at).astype(float)
    for i in range(0, len(place), 1 << 12):
        part, here = place[i : i + (1 << 12)], held[i : i + (1 << 12)]
        out[part[here]] = forward_backward(own[which[part]], here, model.moves)[0][here]
    return w, out


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The number of letters in each range of UTF-8 bytes.

    Outside ASCII, every character counts but those of the blocks for signs
    and punctuation: U+0080 to U+00BF, U+2000 to U+2BFF and U+3000 to U+303F.
    """
    after = np.append(data[1:], 0)[: len(data)]
    sign = (data == 0xC2) | ((data == 0xE2) & (after < 0xB0)) | ((data == 0xE3) & (after == 0x80))
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128) | ((data >= 0xC0) & ~sign)
    sums = np.concatenate([[0], np.cumsum(letter)])
    return sums[end] - sums[start]


def excerpt(text: str) -> str:
    """At most ``RUNS`` runs of ``RUN`` words, drawn from the whole text; the same ones each time."""
    found = _WORD.findall(text)
    starts = range(0, len(found), RUN)
    return " ".join(" ".join(found[i : i + RUN]) for i in sorted(random.Random(len(found)).sample(starts, min(RUNS, len(starts)))))


def train(docs: DataFrame, id: str, text: str, lang: str, sample: int = SAMPLE) -> Model:
    """A model from the ``docs`` with a label, at most ``sample`` of each language: those with the smallest hashes.

    The driver gets an ``excerpt`` of each of these and no more.
    """
    place = F.pmod(F.xxhash64(id, text), F.lit(1 << 40)).alias("place")
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(F.col(lang).alias("lang"), F.col(text).alias("text"), place)
    number = usable.groupBy("lang").agg(F.count("*").alias("n"))
    # Twice as many as wanted and some more, so that the smallest are among them and no task ranks a whole language.
    near = usable.join(F.broadcast(number), "lang").where(F.col("place") / (1 << 40) * F.col("n") < 2 * sample + 100)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    rows = near.select("lang", "place", F.udf(excerpt, useArrow=False)("text").alias("text")).withColumn("turn", turn).where(F.col("turn") <= sample).collect()
    rows.sort(key=lambda r: (r.lang, r.turn))
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0)))


RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def label_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score: the language of most letters in the whole text, and its share.

    Columns of these names are replaced.
    ``UNKNOWN`` with score 0 stands for null texts and texts without a
    letter, and for all texts if nothing could be learned.
    """

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        names, shares = [], []
        filled = pc.fill_null(texts, "")
        for part in slices(pc.binary_length(filled).to_numpy(zero_copy_only=False), BLOCK):
            some = filled[part]
            w, p = word_languages(model, some)
            total = np.zeros((len(some), len(model.languages) or 1))
            # A text whose only letters stand among signs, such as an ordinal's, is decided by those.
            votes = letters(raw(some)[0], w.start, w.end) + 1e-9 * (w.end - w.start)
            for k in range(p.shape[1]):
                total[:, k] = np.bincount(w.text, p[:, k] * votes, len(some))
            best, whole = total.argmax(1), total.sum(1)
            for t, k, row, all_ in zip(some, best.tolist(), total, whole.tolist()):
                known = all_ > 0 and has_letter(t.as_py())
                names.append(model.languages[k] if known else UNKNOWN)
                shares.append(min(1.0, float(row[k]) / all_) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["lang_pred", "score"])

    (found,) = fresh(docs, "found")
    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn(found, predict(F.col(text))).select(*rest, f"{found}.lang_pred", f"{found}.score")
