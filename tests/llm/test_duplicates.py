"""Exact and near duplicates and repeated passages against plain Python."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from requestflow.llm import exact_dedup, ngram_join, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_groups(docs, rows, none):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, heavy=4).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i])[1:] == (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())
    left = exact_dedup.drop_duplicates(docs, heavy=4)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_dedup.duplicate_groups(none).count() == exact_dedup.drop_duplicates(none).count() == 0


def test_exact_repeated_ids_keep_one_row(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.duplicate_groups(twice).collect()
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(sha256(t).hexdigest() for t in (b"a", b"b"))
    assert sorted(map(tuple, exact_dedup.drop_duplicates(twice).collect()), key=str) == [(1, "a"), (None, "b")]


def test_near_duplicate_components(docs, rows, none):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for r in rows:
        w = WORD.findall((r[1] or "").translate(lower))
        sets[r[0]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along links until nothing changes
        before = dict(least)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
        if before == least:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Texts without words stay, one of each text.
    wordless = {r[1] for r in rows if not sets[r[0]]}
    assert kept.count() == len({least[i] for i, s in sets.items() if s}) + len(wordless) + 1
    assert ngram_join.near_duplicates(none).count() == 0


def test_near_duplicates_within_a_group_of_rare_ngrams(spark, monkeypatch):
    """Of three texts that begin alike, only the last two are near copies; in some triples all three have one prefix."""
    none = np.zeros(0, np.uint64)
    monkeypatch.setattr(ngram_join, "common_ngrams", lambda texts, n: (none, none))
    texts = []
    for i in range(200):
        begin = " ".join(f"w{i}n{k}" for k in range(10))
        texts += [f"{begin} a{i} b{i} c{i}", f"{begin} x{i} y{i} z{i}", f"{begin} x{i} y{i} q{i}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: i - (i % 3 == 2) for i in range(600)}


def test_repeated_passages(docs, rows, none):
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect()}
    for i, w in texts.items():
        keep = [True] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                keep[k : k + 35] = [False] * 35
        kept = [x for x, y in zip(w, keep) if y]
        assert got[i] == (" ".join(kept), len(w), len(w) - len(kept))
    assert repeated_passages.remove_repeats(none).count() == 0


def test_intervals_merge():
    assert repeated_passages.intervals(np.array([9, 0, 1, 4, 20]), 5) == [(0, 14), (20, 25)]


def test_groups_are_joined_once_however_the_rows_are_spread(spark, monkeypatch):
    """Copies with small changes at the end share their prefixes; every block of documents tells these again."""
    texts = [" ".join(f"w{i % 40}n{k}" for k in range(60)) + f" end{i % 7}" for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, real = [], ngram_join.shared_places

    def counted(rows, mixed):
        places = real(rows, mixed)
        seen.append((places.count(), places.select("part", "gram").distinct().count()))
        return places

    monkeypatch.setattr(ngram_join, "shared_places", counted)
    found = [{tuple(r) for r in ngram_join.near_duplicates(docs.repartition(n)).collect()} for n in (2, 24)]
    assert found[0] == found[1] and all(rows == distinct > 0 for rows, distinct in seen)
