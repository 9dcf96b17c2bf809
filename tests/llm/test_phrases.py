"""Phrase mining against counting in plain Python, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from larder.llm import phrases

DOCS = "doc_id long, text string, lang string, n long, word string"


def expected(docs, least, k):
    counts, n = {}, Counter()
    for lang, text in docs:
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(w)
            c.update(tuple(w[i : i + j]) for j in range(1, 6) for i in range(len(w) - j + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {(q[i : i + j], a) for q, a in frequent.items() for j in range(2, len(q)) for i in range(len(q) - j + 1)}
        rows = []
        for p, a in frequent.items():
            if (p, a) not in inside:
                score, _, left, right = min((1000 * a * n[lang] // (c[p[:i]] * c[p[i:]]), i, c[p[:i]], c[p[i:]]) for i in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, r + 1, p.decode(), -a, left, right, n[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(rows)[:k])]
    return sorted(out)


@pytest.mark.parametrize("entries, run", [(2_000_000, 500_000), (40, 3)])
def test_phrases_equal_counting_all(spark, monkeypatch, entries, run):
    monkeypatch.setattr(phrases, "TASK_ENTRIES", entries)
    monkeypatch.setattr(phrases, "RUN_ENTRIES", run)
    rng = random.Random(8)
    vocabulary = ["New", "york", "été", "a", "a", "on-the", "x y"] + [f"w{i}" for i in range(12)]
    docs = [(rng.choice(["en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice([" "] * 9 + ["  ", ", ", ".\n", "\t"]) for _ in range(rng.randrange(80)))) for _ in range(90)]
    docs += [("en", "a a a a a a a"), ("en", None), ("fr", ""), (None, "once upon a time " * 2000), ("und", "once upon")]
    df = spark.createDataFrame([(i, t, lang, 0, "") for i, (lang, t) in enumerate(docs)], DOCS)
    got = phrases.collocations(df.repartition(3), least=5, k=60).collect()
    assert sorted(map(tuple, got)) == expected(docs, 5, 60)
    assert phrases.collocations(df.limit(0)).count() == 0


def test_filters_keep_every_counter():
    rng = np.random.default_rng(1)
    for length in (2, 5):
        keys = rng.integers(0, 2**64, (500, length), np.uint64)
        assert (phrases.restored(phrases.permuted(keys)) == keys).all()
        for bits in (0, 3, 8, 13, 17):
            many, n = phrases.summed(np.concatenate((keys, keys[:90])), np.ones(590, np.int64))
            runs = phrases.packed(many, n, bits).to_pylist()
            back = np.concatenate([phrases.unpacked(r["quotient"], r["remainders"], length, bits) for r in runs])
            assert (back == many).all() and sum(sum(r["counts"]) for r in runs) == 590


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**13, 9 * 10**13, 10**13 + 7, 10**13 + 9), (123456789, 10**12 + 1, 123456790, 987654321987), (100, 1, 100, 100)]
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select(phrases._cut_score(*map(phrases.F.col, "anlr"))).collect()
    assert [r[0] for r in got] == [1000 * a * n // (left * right) for a, n, left, right in rows]
