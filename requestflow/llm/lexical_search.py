"""The best documents for each of a set of queries, by rare shared terms.

The documents' terms are stored once, as far as a query asks for them.  Each
task sorts its documents into impact lists: for each term, those that hold
it, by how much it adds to their score.  A query reads its lists from the
top, step by step; each document met there is looked up in all the lists,
which gives its whole score and marks its places as seen.  The best position
of a list is the end of the part seen without a gap.  No unseen document can
score more than the impacts right after the best positions, so the search
stops when these sum up to less than the last of the best documents so far.
A sum that equals it isn't enough: the unseen document might win the tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestflow.llm.query_set import parts
from requestflow.llm.staging import stage
from requestflow.llm.words import SYMBOLS, batches, words

K = 10
#: A block of documents is searched as soon as it holds so many terms.
POSTINGS = 1 << 22
STEP = 64


class Impacts(NamedTuple):
    """Impact lists of a block of documents, one after another; each begins and ends at ``bounds``.

    ``ranked`` and ``worth`` are the document and impact at each place.
    ``key`` (term times ``documents`` plus document) is sorted, and ``place``
    says where each key stands: that is the direct access.
    """

    documents: int
    bounds: np.ndarray
    ranked: np.ndarray
    worth: np.ndarray
    key: np.ndarray
    place: np.ndarray


def impact_lists(document: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int, terms: int) -> Impacts:
    order = np.lexsort((document, -impact, term))
    key = term[order] * documents + document[order]
    place = np.argsort(key, kind="stable")
    return Impacts(documents, np.searchsorted(term[order], np.arange(terms + 1)), document[order], impact[order], key[place], place)


def best(lists: Impacts, terms: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sum of impacts over ``terms``, and the sums; none below ``least``.

    Of equal sums, the smallest documents win.
    """
    begin, end = lists.bounds[terms], lists.bounds[terms + 1]
    terms, begin, end = terms[end > begin], begin[end > begin], end[end > begin]
    seen = {b: np.zeros(e - b + 1, bool) for b, e in zip(begin.tolist(), end.tolist())}
    known, position, depth, step = np.zeros(lists.documents, bool), begin.copy(), 0, STEP
    top, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(terms):
        met = [lists.ranked[b + depth : min(b + depth + step, e)] for b, e in zip(begin.tolist(), end.tolist())]
        new = np.unique(np.concatenate(met))
        new = new[~known[new]]
        known[new] = True
        wanted = (terms[:, None] * lists.documents + new).ravel()
        at = np.minimum(np.searchsorted(lists.key, wanted), len(lists.key) - 1)
        held = lists.key[at] == wanted
        place = lists.place[at]
        total = np.where(held, lists.worth[place], 0).reshape(len(terms), -1).sum(0)
        places, owner = place[held], np.repeat(np.arange(len(terms)), len(new))[held]
        cuts = np.searchsorted(owner, np.arange(len(terms) + 1))
        for i, b in enumerate(begin.tolist()):
            marks = seen[b]
            marks[places[cuts[i] : cuts[i + 1]] - b] = True
            position[i] += marks[position[i] - b :].argmin()
        new, total = np.append(top, new[total >= least]), np.append(score, total[total >= least])
        order = np.lexsort((new, -total))[:k]
        top, score = new[order], total[order]
        unseen = lists.worth[position[position < end]].sum()
        if unseen < (max(least, score[-1]) if len(top) == k else least):
            break
        depth, step = depth + step, 2 * step
    return top, score


def forward_index(docs: DataFrame, id: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """A stored row per row of ``docs``: id, n (its terms, repeats counted), and those in ``vocabulary`` with their counts."""

    def index(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            w = words(batch.column("text"), lower=True, breaks=SYMBOLS)
            at = np.minimum(np.searchsorted(vocabulary, w.hashes), max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[at] == w.hashes) if len(vocabulary) else at[:0]
            pairs, times = np.unique(w.text[known] * len(vocabulary) + at[known], return_counts=True)
            owner = pairs // max(len(vocabulary), 1)
            cuts = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = lambda x: pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32)))
            yield pa.record_batch({"id": batch.column("id"), "n": pa.array(w.counts.astype(np.int64)), "terms": lists(pairs - owner * len(vocabulary)), "times": lists(times)})

    kind = docs.schema[id].dataType.simpleString()
    return stage(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(index, f"id {kind}, n long, terms array<int>, times array<int>"), "terms")


def term_weight(documents: int, holding: int) -> int:
    """A rare term weighs more: 1000 times the logarithm of its rarity, rounded down."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def search_part(docs: DataFrame, items: pa.Table, id: str, text: str, k: int) -> DataFrame:
    """query (an index into ``items``), id and score of at least the ``k`` best documents of each item."""
    w = words(items["text"], lower=True, breaks=SYMBOLS)
    vocabulary, term = np.unique(w.hashes, return_inverse=True)
    names = items["id"].combine_chunks()
    first = pc.index_in(names, names.unique()).to_numpy(zero_copy_only=False)
    asked = np.unique(first[w.text] * max(len(vocabulary), 1) + term)
    owner = asked // max(len(vocabulary), 1)
    queries = [(int(q), asked[owner == q] % len(vocabulary)) for q in np.unique(owner)]

    index = forward_index(docs, id, text, vocabulary)
    size = index.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    documents, length = size.documents, size.terms or 1
    holding = np.zeros(len(vocabulary), np.int64)
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holding[counted["term"]] = counted["count"]
    weight = np.array([term_weight(documents, int(h)) for h in holding], np.int64)

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = {q: [1] * k for q, _ in queries}  # the best scores of this task so far

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            table = table.take(pc.sort_indices(table["id"]))  # so that of equal scores the smallest ids win
            n, lists = table["n"].to_numpy(), table["terms"].combine_chunks()
            document = np.repeat(np.arange(len(n)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            terms, times = lists.flatten().to_numpy().astype(np.int64), table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            spread = 10 + 90 * n * documents // length
            impacts = impact_lists(document, terms, weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * spread[document])), len(n), len(vocabulary))
            found = []
            for q, terms in queries:
                top, score = best(impacts, terms, k, least[q][-1])
                least[q] = sorted([*least[q], *score.tolist()], reverse=True)[:k]
                found.append((np.full(len(top), q), top, score))
            query, top, score = (np.concatenate(x) for x in zip(*found))
            return pa.record_batch({"query": pa.array(query.astype(np.int32)), "id": table["id"].combine_chunks().take(pa.array(top)), "score": pa.array(score)})

        held, size = [], 0
        for batch in rows if queries else ():
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > POSTINGS:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    kind = docs.schema[id].dataType.simpleString()
    found = index.mapInArrow(search, f"query int, id {kind}, score long")
    named = docs.sparkSession.createDataFrame(pa.table({"query": pa.array(range(len(names.unique())), pa.int32()), "item": names.unique()}))
    return found.join(F.broadcast(named), "query").select("item", "id", "score")


def search(docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", k: int = K) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each of ``queries``: item, rank (from 1), id and score, under the given names.

    A document's score sums, over the terms it shares with the query, the
    term's weight times a share that grows with its count and falls with the
    document's length.  Terms are runs of letters, digits and characters
    outside ASCII, A-Z as a-z.  Equal scores rank by id, smallest first.
    Documents that share no term are left out, so a query without terms has
    no rows.  Null texts have no terms; queries that repeat an id are one.
    """
    found = None
    for part in parts(queries, item, item_text):
        some = search_part(docs, part, id, text, k)
        found = some if found is None else found.union(some)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")
