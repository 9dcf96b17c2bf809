"""Ranked search over texts by reading impact-sorted lists from the top.

Every task turns its texts into lists, one for each term that the queries use,
with the documents it stands in sorted by what it adds to their score.  A
query reads its lists from the top, all down to the same score, and never
looks a document up.  What a document has gathered is its lowest score; what
the lists in which it has not been seen could still add gives its highest.
Reading goes on until no document outside the best can reach them and the
scores of the best are final.

Rarer terms weigh more, and a term counts less in longer texts and the more
often it repeats (BM25 in whole numbers, so every run gives the same order).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.ranking import first_rows
from larder.llm.storage import saved
from larder.llm.words import words

BLOCK_BYTES = 4 << 20  # of query texts that are searched for at once
INTERVALS = 1 << 24  # documents times lists for which score intervals are worth keeping
SHARD_POSTINGS = 4_000_000  # entries of the lists that a task holds at once


def _known(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes belong to the sorted vocabulary, and their places there."""
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[place] == hashes)
    return at, place[at]


def _postings(w, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences of each known term in each text."""
    at, term = _known(vocabulary, w.hash)
    pair, count = np.unique(w.row[at].astype(np.int64) * len(vocabulary) + term, return_counts=True)
    return pair // len(vocabulary), pair % len(vocabulary), count


def _counted(vocabulary: np.ndarray):
    """Of each task: documents holding each term; at -1 documents with any
    word, at -2 all words."""

    def count(batches):
        holding, docs, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for w in words(batch.column(0)):
                holding += np.bincount(_postings(w, vocabulary)[1], minlength=len(vocabulary))
                docs, total = docs + int((w.counts > 0).sum()), total + len(w.hash)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate(([-1, -2], at)), "n": np.concatenate(([docs, total], holding[at]))})

    return count


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents below ``size`` with the highest sums, and these sums,
    best first; equal sums by smaller number.  Only sums of ``floor`` or more
    count.

    Each list holds documents and what they gain, highest gain first.
    """
    low, read = np.zeros(size, np.int64), [0] * len(lists)
    level = max((int(gain[0]) for _, gain in lists if len(gain)), default=0)
    while True:
        level //= 2
        left = np.zeros(len(lists), np.int64)  # the most that each list can still add
        for i, (docs, gain) in enumerate(lists):
            end = int(np.searchsorted(-gain, -level, side="right"))
            low[docs[read[i] : end]] += gain[read[i] : end]
            read[i], left[i] = end, gain[end] if end < len(gain) else 0
        kth = max(floor, int(np.partition(low, size - k)[size - k]) if size > k else 0)
        able = np.flatnonzero(low + left.sum() >= kth)
        if level > 0 and (left.sum() >= kth or len(able) * len(lists) > INTERVALS):
            continue  # a document not seen yet can still be among the best, or very many can
        open_ = np.zeros(len(able), np.int64)
        if level > 0:
            place = np.full(size, -1)
            place[able] = np.arange(len(able))
            for (docs, _), end, most in zip(lists, read, left):
                seen = place[docs[:end]]
                open_ += most
                open_[seen[seen >= 0]] -= most
        reach = low[able] + open_ >= kth
        if not open_[reach].any():
            able = able[reach]
            best = able[np.lexsort((able, -low[able]))][:k]
            return best, low[best]


def _found(vocabulary: np.ndarray, weight: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], k: int, docs_total: int, words_total: int):
    """The best documents of each task for every query."""

    def search(batches):
        best: list[pa.Table | None] = [None] * len(queries)
        held: list[tuple] = []

        def answer():
            ids = pa.concat_arrays([h[0] for h in held])
            base = np.concatenate(([0], np.cumsum([len(h[0]) for h in held])))
            order = pc.sort_indices(ids, null_placement="at_end").to_numpy()  # documents are numbered by their ids
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            doc = number[np.concatenate([h[1] + b for h, b in zip(held, base)])]
            term, gain = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
            held.clear()
            by = np.lexsort((-gain, term))
            doc, gain = doc[by], gain[by]
            bounds = np.searchsorted(term[by], np.arange(len(vocabulary) + 1))
            for q, (terms, times) in enumerate(queries):
                lists = [(doc[bounds[t] : bounds[t + 1]], gain[bounds[t] : bounds[t + 1]] * weight[t] * n) for t, n in zip(terms, times) if weight[t] > 0 and bounds[t] < bounds[t + 1]]
                if not lists:
                    continue
                before = best[q]
                full = before is not None and before.num_rows == k
                at, score = best_of_lists(lists, len(order), k, before["score"][k - 1].as_py() if full else 1)
                if len(at):
                    rows = pa.table({"doc_id": ids.take(pa.array(order[at])), "score": score})
                    rows = pa.concat_tables([before, rows]) if before is not None else rows
                    best[q] = rows.take(pc.sort_indices(rows, [("score", "descending"), ("doc_id", "ascending")], null_placement="at_end")[:k]).combine_chunks()

        for batch in batches:
            for w in words(batch.column(1)):
                row, term, count = _postings(w, vocabulary)
                m = 75 + 25 * w.counts * docs_total // max(1, words_total)
                gain = 1_000_000_000 * count // (1000 * count + 12 * m[row])
                held.append((batch.column(0).slice(w.first, w.rows), row, term, gain))
                if sum(len(h[1]) for h in held) >= SHARD_POSTINGS:
                    answer()
        if held:
            answer()
        for q, rows in enumerate(best):
            if rows is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.num_rows, q)), *(rows[c].combine_chunks() for c in ("doc_id", "score"))], names=["query", "doc_id", "score"])

    return search


def _blocks(items: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for r in items.toLocalIterator():
        block.append(r)
        size += len(r["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for the text of
    each item, best first, equal scores by smaller ``doc_id`` (null last).

    Terms are runs of letters and digits; case counts beyond A-Z only.  Terms
    that an item repeats count as often.  Documents without any of its terms
    have no score, so an item may have fewer than ``k``; items and documents
    whose text is null or empty match nothing.  Repeated rows of ``items`` count
    once; repeated documents each take a rank.  Texts are read whole.  Queries
    are taken in blocks of bounded size, each against all documents; terms are
    told apart by 64-bit hashes.
    """
    key, ids = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    none = docs.sparkSession.createDataFrame([], f"item_id {ids}, rank int, doc_id {key}, score long")
    answers = []
    for block in _blocks(items.select("item_id", "text").filter("text is not null").distinct()):
        hashes = [np.zeros(0, np.uint64)] * len(block)
        for w in words(pa.array([r["text"] for r in block])):
            for i, h in enumerate(np.split(w.hash, w.offsets[1:-1])):
                hashes[w.first + i] = h
        vocabulary = np.unique(np.concatenate(hashes))
        if not len(vocabulary):
            continue
        queries = [tuple(np.unique(np.searchsorted(vocabulary, h), return_counts=True)) for h in hashes]
        counts = docs.select("text").mapInArrow(_counted(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        n = {r["term"]: r["n"] for r in counts.collect()}  # no more than the block's terms
        total = n.get(-1, 0)
        weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n.get(t, 0) + 1))) for t in range(len(vocabulary))])
        found = docs.select("doc_id", "text").mapInArrow(_found(vocabulary, weight, queries, k, total, n.get(-2, 0)), f"query long, doc_id {key}, score long")
        best = first_rows(found, "query", [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k)
        names = docs.sparkSession.createDataFrame([(q, r["item_id"]) for q, r in enumerate(block)], f"query long, item_id {ids}")
        answers.append(saved(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "search-results"))
    for a in answers:
        none = none.unionByName(a)
    return none
