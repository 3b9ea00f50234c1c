"""Ranked search, benchmark passages and phrases against plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from requestflow.llm import collocations, decontamination, lexical_search, query_set

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def items(rows):
    """Passages of the documents and other texts: short, repeated, empty and null ones, and one without an id."""
    draw, out = random.Random(8), []
    for i in range(40):
        w = terms(rows[draw.randrange(60)][1])
        at = draw.randrange(len(w))
        out.append((i, " ".join(["before"] * (i % 3) + w[at : at + draw.choice([1, 2, 6, 12, 40])] + ["After!"] * (i % 2))))
    return [*out, (40, None), (41, "..."), (3, "one more text of item three"), (None, rows[0][1]), (42, rows[0][1]), (43, rows[0][1])]


@pytest.fixture(scope="module")
def asked(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def best_documents(rows, items, k):
    held = [(r[0], Counter(terms(r[1]))) for r in rows if terms(r[1])]
    n, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, some in wanted.items():
        found = []
        for i, c in held:
            m = 10 + 90 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in some & set(c))
            found += [(-score, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def test_ranked_search(docs, rows, asked, items, none, monkeypatch):
    assert sorted(map(tuple, lexical_search.search(docs, asked).collect()), key=str) == best_documents(rows, items, 10)
    assert lexical_search.search(none, asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0
    # The query set in many parts, documents in many blocks, lists read in short steps.
    monkeypatch.setattr(lexical_search, "STEP", 1)
    monkeypatch.setattr(lexical_search, "POSTINGS", 300)
    monkeypatch.setattr(lexical_search, "parts", lambda *a: query_set.parts(*a, most=1500))
    assert sorted(map(tuple, lexical_search.search(docs, asked, k=3).collect()), key=str) == best_documents(rows, items, 3)


def test_search_stops_early_but_not_at_a_tie():
    draw = np.random.default_rng(3)
    for _ in range(300):
        held = draw.integers(0, 4, (5, 40)) * (draw.random((5, 40)) < 0.5)
        term, document = np.nonzero(held)
        lists = lexical_search.impact_lists(document, term, held[term, document], 40, 5)
        total = held[[0, 2, 4]].sum(0)
        want = np.lexsort((np.arange(40), -total))[:4]
        top, score = lexical_search.best(lists, np.array([0, 2, 4]), 4)
        assert top.tolist() == want[total[want] > 0].tolist() and score.tolist() == total[top].tolist()


def test_benchmark_passages(docs, rows, asked, items, none):
    windows = defaultdict(set)
    for item, text in items:
        w = terms(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    found = decontamination.find_leaks(docs, asked)
    counted = found.select("doc_id", "n_words", decontamination.words_hit(found["matches"]).alias("hit"), decontamination.items_hit(found["matches"]).alias("items"), "matches")
    clean = set()
    for r in counted.collect():
        w, hit, named = terms(rows[r.doc_id][1]), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    named |= windows[tuple(w[i : i + size])]
        assert (r.n_words, r.hit, r["items"]) == (len(w), len(hit), sorted(str(x) for x in named if x is not None))
        for m in r.matches:  # no match can be made longer
            text = next(terms(t) for i, t in items if str(i) == str(m["item"]) and " ".join(w[m.start : m.start + m.length]) in " ".join(terms(t)))
            assert m.length >= min(10, len(text))
        clean |= set() if hit else {r.doc_id}
    left = decontamination.drop_contaminated(docs, asked)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == clean
    assert decontamination.find_leaks(none, asked).count() == 0
    assert decontamination.drop_contaminated(docs, asked.limit(0)).count() == len(rows)


def test_benchmark_in_parts(docs, asked, monkeypatch):
    whole = {r.doc_id: {tuple(m) for m in r.matches} for r in decontamination.find_leaks(docs, asked).collect()}
    monkeypatch.setattr(decontamination, "parts", lambda *a: query_set.parts(*a, most=1000))
    assert whole == {r.doc_id: {tuple(m) for m in r.matches} for r in decontamination.find_leaks(docs, asked).collect()}


def test_suffix_array():
    draw = np.random.default_rng(1)
    for n in (1, 2, 50, 300):
        s = draw.integers(0, 3, n)
        order = decontamination.suffix_array(s, n)
        assert order.tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def phrases(rows, least, top):
    """Per language, every phrase with its count, the long way round."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    out = []
    for lang, c in counts.items():
        known = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= known[p[i:j]]}
        found = []
        for p in known.keys() - within:
            score, k = min((1000 * c[p] * total[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases(spark, docs, rows, none):
    draw = random.Random(6)
    words = ["New", "york", "of", "the", "É", "a\x0bb", "x\ty", "z,", "end.", "漢字"]
    more = [(1000 + i, " ".join(draw.choice(words) for _ in range(30)), None, draw.choice(["x", "y", None]), None, "", "") for i in range(200)]
    some = docs.union(spark.createDataFrame(more, docs.schema))
    want = phrases([(r[3], r[1]) for r in [*rows, *more]], 4, 150)
    assert sorted(map(tuple, collocations.collocations(some, least=4, top=150).collect())) == want and len(want) == 450
    assert collocations.collocations(none).count() == 0


def test_phrases_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(collocations.Block, "phrases", lambda self, n: (np.zeros(max(len(self.piece) - n + 1, 0), np.uint64), self.piece[: len(self.piece) - n + 1] == self.piece[n - 1 :]))
    texts = [("x", "a b. a bc. a b. ab c")] * 3
    docs = spark.createDataFrame(texts, "lang string, text string").coalesce(1)
    known = collocations.Bitmap(np.full(4096, 255, np.uint8))
    got = {(r["size"], r.phrase): r.n for r in collocations.phrase_counts(docs.selectExpr("lang", "0L salt", "text"), 2, known).collect()}
    assert got == {(0, ""): 24, (1, "a"): 9, (1, "b"): 6, (1, "bc"): 3, (1, "ab"): 3, (1, "c"): 3, (2, "a b"): 6, (2, "a bc"): 3, (2, "ab c"): 3}
