"""Quality rules whose cutoffs are certified on labelled documents.

A document is rejected when a measure of its text (symbols, repeated lines,
repeated words, capitals) passes a cutoff.  Cutoffs are set for each stratum
from documents labelled good or bad; small strata share theirs.  An exact
binomial test shows, for a whole set of cutoffs at once, that the share of
good documents that they reject stays below a stated risk: in each stratum
with enough labels, and over all small strata together.  A small stratum that
loses more than its share of good labels to the common cutoffs goes without.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from requestflow.llm.staging import fresh, stage
from requestflow.llm.words import BLOCK, hashed, mix, raw, slices, windows, words

REPEAT = 8
RISK, ERROR = 0.02, 0.05
STEPS = 200
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
_LINE = ord("\n")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    (data, at), w = raw(texts), words(texts)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])
    character = (data & 0xC0) != 0x80
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    n, text = len(w.bounds) - 1, w.text
    salt = mix(np.arange(n, dtype=np.uint64))

    line = np.unique(np.concatenate([at[:-1], np.flatnonzero(data == _LINE) + 1]))
    line = line[line < len(data)]
    until = np.append(line[1:], len(data)) if len(line) else line
    until = until - (data[until - 1] == _LINE)
    said = np.searchsorted(w.start, line) < np.searchsorted(w.start, until)
    line, until = line[said], until[said]
    owner = np.searchsorted(at, line, "right") - 1
    _, first = np.unique(hashed(data, line, until) ^ salt[owner], return_index=True)
    lines = np.bincount(owner, minlength=n)

    repeated = np.zeros(len(text) + 1, np.int64)
    seen = windows(w.hashes, REPEAT)
    inside = np.flatnonzero(text[: len(seen)] == text[len(text) - len(seen) :])
    _, which, times = np.unique(seen[inside] ^ salt[text[inside]], return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    np.add.at(repeated, again, 1)
    np.add.at(repeated, again + REPEAT, -1)
    covered = np.bincount(text, np.cumsum(repeated[:-1]) > 0, n) if len(text) else np.zeros(n)
    return dict(zip(COUNTS, (w.counts, total(character & ~space), total(_SYMBOL[data]), lines - np.bincount(owner[first], minlength=n), covered.astype(np.int64), lines, total((data >= 65) & (data <= 90)))))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts(texts: pa.Array) -> pa.Array:
    """The ``COUNTS`` of whole texts as a struct; a null text has none."""
    texts = pc.fill_null(texts, "")
    parts = [text_counts(texts[part]) for part in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), BLOCK)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *(p[name] for p in parts)]).astype(np.int64)) for name in COUNTS], list(COUNTS))


def measures(c: str) -> dict[str, Column]:
    """What the cutoffs are for, in steps of 1 / ``STEPS``; ``c`` is a struct of ``COUNTS``."""
    share = lambda part, whole: F.when(F.col(f"{c}.{whole}") > 0, F.least(F.lit(STEPS), F.floor(STEPS * F.col(f"{c}.{part}") / F.col(f"{c}.{whole}")))).otherwise(0).cast("int")
    return {"symbols": share("n_symbols", "word_chars"), "lines": share("n_dup_lines", "n_lines"), "repeats": share("n_repeat_words", "n_words"), "capitals": share("n_capitals", "word_chars")}


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` hits in ``n`` draws with chance ``p``."""
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p)) for i in range(k + 1)))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int:
    """The cutoff for one scale, from counts of good and bad documents at each step; the last step rejects nothing.

    Cutoffs are tested from the loosest on, and the first that fails ends the
    search, so one scale spends ``error`` once.  Of those that pass, the
    loosest that still rejects nearly all the bad documents within reach is
    taken: good ones shouldn't pay for nothing.
    """
    above = lambda x: x[::-1].cumsum()[::-1] - x
    lost, caught, n, last = above(good), above(bad), int(good.sum()), len(good) - 1
    strictest = last
    for cutoff in range(last - 1, -1, -1):
        tested = strictest < last and lost[cutoff] == lost[strictest]
        if not tested and (lost[cutoff] > risk * n or binomial_tail(int(lost[cutoff]), n, risk) > error):
            break
        strictest = cutoff
    return int(np.flatnonzero(caught[strictest:] >= 0.98 * caught[strictest])[-1]) + strictest if caught[strictest] else last


def severities(bad: np.ndarray) -> np.ndarray:
    """One scale for all measures: the severity of each step of each measure, from counts of bad documents there.

    A document is as severe as its worst measure, so a cutoff on the scale
    is a cutoff for every measure.  Steps that catch many bad documents for
    the range that they reject are the most severe; those that catch none
    have severity 0.  Good documents have no say in this, which keeps a later
    test on them exact.
    """
    steps = []
    for measure, counted in enumerate(bad):
        above, at = counted[::-1].cumsum()[::-1] - counted, STEPS
        while above[at] < above[0]:
            gain = (above[:at] - above[at]) / (at - np.arange(at))
            to = int(gain.argmax())
            steps += [(gain[to], measure, step) for step in range(to + 1, at + 1)]
            at = to
    out = np.zeros(bad.shape, np.int64)
    for severity, (_, measure, step) in enumerate(sorted(steps), 1):
        out[measure, step] = severity
    return out


def strata_groups(good: dict[str | None, int], risk: float, error: float) -> dict[str | None, int]:
    """The group of each stratum, from its number of good documents: its own, or 0 for all that are too small to certify anything."""
    enough = log(error / max(1, len(good))) / log1p(-risk)
    large = [s for s, n in good.items() if n >= enough]
    return {s: large.index(s) + 1 if s in large else 0 for s in good}


def cutoffs(measured: DataFrame, labels: DataFrame, id: str, counted: str, stratum: str, risk: float = RISK, error: float = ERROR) -> tuple[dict[str | None, list[int]], list[int]]:
    """Certified cutoffs for the measures, in their order: by stratum, and for all other strata together.

    ``labels`` has ``id`` and quality (1 good, 0 bad).  All cutoffs of a
    stratum are tested as one rule against the whole ``risk``; ``error`` is
    split over the rules (Bonferroni).  Strata with too few good documents
    for a rule of their own share one, but for those whose own good documents
    it rejects too often.  The driver gets one row per stratum, measure and
    step.
    """
    kinds = measures(counted)
    known = labels.where("quality is not null").groupBy(id).agg(F.max("quality").alias("quality"))
    steps = measured.select(id, F.col(stratum).alias("stratum"), F.array(*kinds.values()).alias("steps"), base_failed(counted).alias("failed"))
    steps = stage(steps.join(known, id).select("stratum", "steps", (F.col("quality") == 1).alias("good"), ((F.col("quality") == 0) & ~F.col("failed")).alias("bad")), "steps")
    number = lambda c: F.count(F.when(F.col(c), 1)).alias(c)
    good: dict = {}
    bad: dict = {}
    for r in steps.select("stratum", "good", "bad", F.posexplode("steps").alias("measure", "step")).groupBy("stratum", "measure", "step").agg(number("good"), number("bad")).collect():
        good[r.stratum] = good.get(r.stratum, 0) + (r.good if r.measure == 0 else 0)
        bad.setdefault(r.stratum, np.zeros((len(kinds), STEPS + 1), np.int64))[r.measure, r.step] = r.bad
    group = strata_groups(good, risk, error)
    scales = {g: severities(sum(bad[s] for s in group if group[s] == g)) for g in set(group.values())}
    nothing = [STEPS] * len(kinds)
    if not group:
        return {}, nothing

    kind = steps.schema["stratum"].dataType.simpleString()
    table = steps.sparkSession.createDataFrame([(s, g, scales[g].tolist()) for s, g in group.items()], f"name {kind}, group int, scale array<array<int>>")
    severity = F.array_max(F.zip_with("scale", "steps", lambda scale, step: F.get(scale, step)))
    rows = steps.join(F.broadcast(table), F.col("stratum").eqNullSafe(F.col("name"))).groupBy("name", "group", severity.alias("severity")).agg(number("good"), number("bad")).collect()
    found, spared = {}, {}
    for g, scale in scales.items():
        split = np.zeros((2, int(scale.max()) + 1), np.int64)
        for r in rows:
            if r.group == g:
                split[:, r.severity] += r.good, r.bad
        most = certified_cutoff(*split, risk, error / len(scales))
        found[g] = [int(np.flatnonzero(s <= most)[-1]) for s in scale]
        for s in (s for s in group if group[s] == g == 0):
            if sum(r.good for r in rows if r.name == s and r.severity > most) > risk * good[s]:
                spared[s] = nothing
    return {s: found[g] for s, g in group.items() if g} | spared, found.get(0, nothing)


def base_failed(c: str) -> Column:
    """Whether a text has under 20 words, or over 30 % of them in repeated passages; ``c`` is a struct of ``COUNTS``."""
    return (F.col(f"{c}.n_words") < 20) | (100 * F.col(f"{c}.n_repeat_words") > 30 * F.col(f"{c}.n_words"))


def judge(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``docs`` with counts (a struct), base_failed and kept, which replace columns of these names.

    A null text has no words and fails.
    Texts under 20 words, or with over 30 % of their words in repeated
    passages, fail at once.  The others are kept unless a measure passes the
    certified cutoff of their stratum, or the one shared by all strata with
    too few labels; if these have too few together, they have no cutoffs.
    """
    # At most 2**20 rows whatever the input, so safe to broadcast: most texts without a label aren't counted for the cutoffs.
    (slot,) = fresh(docs, "slot")
    place = F.pmod(F.xxhash64(F.col(id).cast("string")), F.lit(1 << 20)).alias(slot)
    known = docs.select("*", place).join(F.broadcast(labels.where("quality is not null").select(place).distinct()), slot, "left_semi")
    own, shared = cutoffs(known.withColumn("counts", counts(F.col(text))), labels, id, "counts", stratum, risk, error)
    measured = docs.withColumn("counts", counts(F.col(text)))
    over = F.lit(False)
    for i, measure in enumerate(measures("counts").values()):
        cutoff = F.lit(shared[i])
        for value, found in own.items():
            cutoff = F.when(F.col(stratum).eqNullSafe(F.lit(value)), found[i]).otherwise(cutoff)
        over = over | (measure > cutoff)
    return measured.withColumn("base_failed", base_failed("counts")).withColumn("kept", ~F.col("base_failed") & ~over)


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, columns unchanged."""
    names = fresh(docs.drop("counts", "base_failed", "kept"), "row")
    packed = docs.select("*", F.struct(*docs.columns).alias(names[0]))
    return judge(packed, labels, **options).where("kept").select(f"{names[0]}.*")
