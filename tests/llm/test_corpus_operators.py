"""Corpus operators against plain Python on small tables.

All texts, pages and insults here are made up for the tests.
"""

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import content, decontaminate, jaccard, language, licenses, mixing, templates, topk, toxicity, warc
from larder.llm.bits import may_hold

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, words=("alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine", "rowan", "willow")):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


def table(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_mix_reaches_targets_and_never_exceeds_the_cap(spark):
    rows = [(i, prose(i, 1 + i % 9), "en", s, 0) for i, s in enumerate(["a", "b", "b", None, "c"] * 60)] + [(900, None, "en", "a", 0)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    total = {r.source: r.source_size for r in got}
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(total.values()))
    for source in total:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 9
        assert all(r.taken <= 2 * r.size for r in own)


def test_top_k_equals_scoring_all_pairs(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1 + i % 3) for _ in range(6)]) for i in range(90)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_inner_products(vectors, vectors.filter("vec_id % 10 = 0"), k=4, block_rows=16, query_rows=4, head=2)
    import math
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected


def test_archives_return_pages_that_hold_records_themselves(spark, out_dir):
    inner = "<p>\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\nno header</p>"
    pages = {1: "<p>é</p>", 2: inner, 3: None, 4: "<p>é</p>", 5: "", 6: inner + "x", 7: "tail\r\n\r\n"}
    df = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in pages.items()], "page_id long, url string, html string").coalesce(1)
    warc.write_warc(df, f"{out_dir}/w", written_at="2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.archived_pages(warc.read_warc(spark, f"{out_dir}/w")).collect()}
    assert set(got) == set(pages)
    for i, r in got.items():
        raw = (pages[i] or "").encode()
        first = min(j for j, h in pages.items() if (h or "") == (pages[i] or ""))
        assert r.payload_bytes == len(raw)
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload is None if first != i else bytes(r.payload) == raw


def test_archives_keep_pages_without_an_id(spark, out_dir):
    rows = [(1, "u", "<p>one</p>"), (None, "u", "<p>two</p>"), (3, "u", "<p>three</p>"), (None, "u", "<p>one</p>"), (5, "u", "<p>five</p>")]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{out_dir}/w", written_at="2024-01-01T00:00:00Z")
    got = warc.archived_pages(warc.read_warc(spark, f"{out_dir}/w")).collect()
    assert sorted((r.page_id or 0, bytes(r.payload).decode()) for r in got) == sorted((i or 0, h) for i, _, h in rows)


def test_archives_keep_every_row_of_repeated_ids(spark, out_dir):
    # Other columns have names that the writer uses itself.
    rows = [(1, "AAA"), (5, "AAA"), (5, "BBB"), (7, "CCC"), (7, "CCC"), (8, "CCC"), (9, "BBB"), (9, "BBB")]
    pages = spark.createDataFrame([(i, "u", h, "x", 1) for i, h in rows], "page_id long, url string, html string, digest string, refers_to long")
    warc.write_warc(pages, f"{out_dir}/w", written_at="2024-01-01T00:00:00Z")
    got = warc.archived_pages(warc.read_warc(spark, f"{out_dir}/w")).collect()
    want = [(i, hashlib.sha1(h.encode()).digest(), None if i == (first := min(j for j, g in rows if g == h)) else first) for i, h in rows]
    assert sorted(map(str, want)) == sorted(str((r.page_id, base64.b32decode(r.payload_digest), r.refers_to)) for r in got)
    assert all((r.payload is None) == (r.refers_to is not None) for r in got)
    warc.write_warc(pages.limit(0), f"{out_dir}/none", written_at="2024-01-01T00:00:00Z")


@pytest.mark.parametrize("between, behind", [("\r\n\r\n", ""), ("", "lost"), ("", None)])
def test_damaged_archives_fail(spark, out_dir, between, behind):
    # Made-up records, damaged on purpose: bytes too many between or behind them, or the end cut off.
    record = "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    text = record + between + record + record
    with open(f"{out_dir}/a.warc", "w", newline="") as f:
        f.write(text[:-7] if behind is None else text + behind)
    with pytest.raises(ValueError, match="no record begins"):
        warc.read_warc(spark, f"{out_dir}/a.warc")


def test_benchmark_hits_equal_a_scan_of_all_windows(spark):
    items = [(1, prose(1, 25)), (2, "Short item"), (3, None), (4, prose(4, 10)), (5, prose(1, 25))]
    texts = [prose(50, 30) + " " + prose(1, 25)[:110] + " " + prose(51, 9), "a short ITEM, short item", None, "", prose(4, 10), prose(60, 400)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(table(spark, texts), bench).collect()}
    for i, text in enumerate(texts):
        w, hit, found = PLAIN.findall((text or "").lower()), set(), set()
        for item, t in items:
            t = PLAIN.findall((t or "").lower())
            n = min(10, len(t))
            for a in range(len(t) - n + 1 if n else 0):
                for s in range(len(w) - n + 1):
                    if w[s : s + n] == t[a : a + n]:
                        hit |= set(range(s, s + n))
                        found.add(item)
        names = ",".join(sorted(map(str, found)))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == (len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest())


@pytest.mark.parametrize("k, num", [(3, 90), (5, 80)])
def test_near_duplicates_equal_comparing_all_pairs(spark, k, num):
    rng = random.Random(k)
    texts = [None, "", "one", "one", "one two", prose(1, 40)]
    for base in range(6):
        words = prose(100 + base, 60 + 40 * base).split()
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(3))
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= num * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, texts), k=k, num=num).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_marks_of_a_set_stay_in_one_row():
    texts = pa.array([prose(i, 60) for i in range(5)])
    marks = jaccard._part_marks(3, 80, 100, np.zeros((1 << jaccard.BITS) // 8, np.uint8))
    rows = pa.Table.from_batches(jaccard._marks_by_set(marks)([pa.RecordBatch.from_arrays([texts], names=["text"])]))
    each = np.concatenate([m for m, _ in marks(texts)]).view(np.int64)
    assert rows.num_rows == len(set(rows.column("node").to_pylist())) == 5
    assert rows.column("marks").combine_chunks().flatten().to_pylist() == each.tolist()


def test_families_of_many_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_TOKENS", 600)
    rng = random.Random(5)
    texts = []
    for base in range(4):
        words = prose(200 + base, 60).split()
        for _ in range(30):
            copy = list(words)
            for _ in range(rng.choice([1, 2, 3, 8, 15])):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(300))
            texts.append(" ".join(copy))
    sets = [{tuple(w) for w in zip(t.split(), t.split()[1:], t.split()[2:])} for t in texts]
    component = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 80 * len(x | y) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(table(spark, texts), k=3, num=80).collect()}
    assert got == dict(enumerate(component))
    assert 4 < len(set(component)) < len(texts)


def test_common_tokens_are_counted_in_all_texts(spark):
    texts = [f"seen often seen{i} once" for i in range(jaccard.FEW + 1)] + ["held by few"] * jaccard.FEW
    common = jaccard.common_tokens(table(spark, texts).repartition(4), 2)
    hashes = {t: next(jaccard._sets(pa.array([t]), 2))[3] for t in ("seen often", "held by", "seen1 once")}
    assert {t: bool(may_hold(common, h)[0]) for t, h in hashes.items()} == {"seen often": True, "held by": False, "seen1 once": False}


def test_license_phrases_and_near_quotes(spark):
    texts = ["Released under the MIT License. Under the mit license", "This work was licensed under the GNU General Public License, version 3.", None, prose(3, 50)]
    got = {r.doc_id: r for r in licenses.license_notices(table(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 1, 5, "mit")
    assert (got[1].base_labels, got[1].labels) == ("", "gpl-3")
    assert (got[2].n_words, got[2].labels, got[3].labels, got[3].score) == (0, "", "", 0.0)


def test_license_notices_in_their_usual_wrapping(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or"""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""
    texts = [f"{prose(i, 20)}\n\n{notice}\n\n{prose(i + 9, 20)}" for i, notice in enumerate((mit, bsd, gpl, mpl))]
    texts += [mit.replace("\n", "\r\n"), "This source code form is subject\n\nto the terms of\n\nother people"]
    got = {r.doc_id: r.labels for r in licenses.license_notices(table(spark, texts)).collect()}
    assert got == {0: "mit", 1: "bsd", 2: "gpl", 3: "mpl-2", 4: "mit", 5: ""}


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = "<html><head><title>T</title></head><body><nav><a>Home page</a></nav><div class='ad'>Buy many things now</div><article><h1>Tree &amp; leaf</h1><p>Oak <b>tr</b>ees\n grow.</p><script>x()</script></article><footer>All rights</footer></body>"
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "plain words"), (4, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in content.main_texts(pages).collect()}
    assert got == {1: "Tree & leaf Oak trees grow.", 2: "", 3: "plain words", 4: "<p" if got[4] else ""}


@pytest.mark.parametrize("page, text", [
    ("<html class='no-sidebar'><body class='right-sidebar'><p>Oak grows.</p><div class='sidebar'>Links</div></body></html>", "Oak grows."),
    ("<body><article class='post comments-open'><p>Oak grows.</p></article><div id='comments'>Nice</div></body>", "Oak grows."),
    ("<body><div class='has-sidebar'><div><main id='share'>Oak grows.</main></div><div class='ad'>Buy</div></div></body>", "Oak grows."),
    ("<body><article>Oak grows.<div class='comments'><article class='comment'>Nice</article></div></article></body>", "Oak grows."),
    ("<body><p class='ad'>Buy<p>Oak grows.<p>Elm too.</body>", "Oak grows. Elm too."),
    ("<body><ul><li class='share'>Send<ul><li>by mail</ul><li>Oak grows.</ul>Elm too.</body>", "Oak grows. Elm too."),
    ("<body><div><div><span class='ad'>Buy</div>Oak grows.</div>Elm too.</body>", "Oak grows. Elm too."),
    ("<body><table><tr><td class='sidebar'>Links</div><td>Oak grows.<tr class='ad'><td>Buy</table>Elm too.</body>", "Oak grows. Elm too."),
    ("<body><div class='ad'><div>Buy</div> now</div>Oak <b>gr</b>ows.<aside>Links", "Oak grows."),
])
def test_only_asides_are_hidden_and_only_to_their_end(page, text):
    assert content.main_text(page, {}) == text


def test_best_stretch_equals_trying_all():
    rng = random.Random(1)
    for _ in range(50):
        s = [rng.randrange(-5, 5) for _ in range(12)]
        a, b = content.best_stretch(s)
        assert sum(s[a:b]) == max(sum(s[i:j]) for i in range(13) for j in range(i, 13))


def test_boilerplate_with_a_varying_field_goes_and_copies_stay(spark):
    texts = [f"{prose(i, 20)}\nPage {i} of this site was printed for you\n{prose(i + 500, 9)}" for i in range(12)] + [prose(7, 30)] * 12 + [None, ""]
    got = {r.doc_id: r for r in templates.without_boilerplate(table(spark, texts)).collect()}
    assert all(got[i].text == "\n".join(texts[i].split("\n")[::2]) for i in range(12))
    assert all(got[i].text == texts[i] for i in range(12, len(texts)))


def test_viterbi_switches_only_where_it_pays():
    import numpy as np
    rng = np.random.default_rng(3)
    scores, row = rng.normal(size=(60, 3)), np.repeat([0, 1, 3], 20)
    scores[5:12, 1] += 4
    got = language.spans(scores, row, 4, 3.0)
    assert (got == np.concatenate([language.path(scores[row == r], 3.0) for r in (0, 1, 3)])).all()


def test_language_and_toxicity_of_odd_texts(spark):
    rows = [(i, prose(i, 15) + (" blockhead " if i % 4 == 0 else " ") + prose(i + 300, 15), "en", "a", 0) for i in range(80)]
    rows += [(i, prose(i, 30, ("straße", "übung", "größe", "schön")), "de", "a", 0) for i in range(80, 120)]
    rows += [(200, None, "en", "a", 0), (201, "12 34", None, None, 0), (202, prose(9, 20) + " blockhaed blockhead", None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    lang = {r.doc_id: r for r in language.languages(docs).collect()}
    assert lang[200].lang_pred == lang[201].lang_pred == "und"
    assert all(lang[i].lang_pred == ("en" if i < 80 else "de") for i in range(120))
    labels = spark.createDataFrame([(i, 1, int(i < 80 and i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert len(toxic) == len(rows) and toxic[200].predicted == 0 and toxic[202].predicted == 1
    assert all(toxic[i].predicted == int(i < 80 and i % 4 == 0) for i in range(120))


def test_misspelled_terms_match_with_one_edit():
    import pyarrow as pa
    from larder.llm.words import words
    w = next(words(pa.array(["blockhead blockhed blockheads blokhaed lowlife lowland"])))
    assert toxicity.Matcher(["blockhead", "lowli*"]).match(w).tolist() == [1, 2, 2, 0, 1, 0]
