"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from larder.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score long, rank int", "item_id string, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in set(items):
        scored = []
        for i, c in counts:
            m = 75 + (25 * c.total() * n) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize("postings, block", [(4_000_000, 4 << 20), (50, 60)])
def test_results_equal_scoring_every_document(spark, monkeypatch, postings, block):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "SHARD_POSTINGS", postings)
    rng = random.Random(3)
    vocabulary = ["Éte", "été", "x1", "THE", "the", "_", "a-b"] + [f"w{i}" for i in range(40)]
    prose = lambda n: " ".join(vocabulary[min(len(vocabulary) - 1, int(rng.expovariate(0.15)))] for _ in range(n))
    docs = [(i, prose(rng.randrange(1, 60))) for i in range(150)] + [(200 + i, "the the w1") for i in range(30)]
    docs += [(300, None), (301, ""), (302, "!!"), (303, "w5 " * 50_000)]
    items = [(f"i{i}", prose(12)) for i in range(12)] + [("none", None), ("empty", ""), ("unknown", "zebra"), ("copies", "the the w1 w1"), ("copies", "the the w1 w1")]
    rng.shuffle(docs)
    got = search.ranked_search(spark.createDataFrame([(*d, None, None) for d in docs], DOCS).repartition(3), spark.createDataFrame(items, ITEMS), k=7)
    assert sorted(map(tuple, got.collect())) == sorted(expected(docs, items, 7))


def test_repeated_documents_and_missing_ids_each_take_a_rank(spark):
    docs = spark.createDataFrame([(None, "w1 w2"), (5, "w1 w2"), (5, "w1 w2"), (9, "w3")], "doc_id long, text string")
    got = search.ranked_search(docs, spark.createDataFrame([("q", "w1")], ITEMS)).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in got] == [(1, 5), (2, 5), (3, None)]
    assert search.ranked_search(docs.limit(0), spark.createDataFrame([("q", "w1")], ITEMS)).count() == 0
    assert search.ranked_search(docs, spark.createDataFrame([], ITEMS)).count() == 0


def test_lists_are_not_read_to_their_end():
    """A clear winner is found although one list could not be read on."""

    class Guarded(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice) and (at.stop or 0) > 500:
                raise AssertionError("read too far")
            return super().__getitem__(at)

    docs = np.arange(1000).view(Guarded)
    gain = np.concatenate(([10**6], np.arange(999, 0, -1)))
    at, score = search.best_of_lists([(docs, gain), (np.array([0]), np.array([10**6]))], 1000, 1)
    assert (at.tolist(), score.tolist()) == ([0], [2 * 10**6])
