"""License notices in documents: stated phrases, and text blocks that hold
most of a known notice.

Blocks are paragraphs, so it does not matter where a notice's lines are
wrapped; a line without words ends one.  Blocks and notices are sets of word
pairs.  Pairs are ordered by how often all documents hold them.  A block that
contains the share ``threshold`` of a notice must hold one of the notice's few
rarest pairs, be large enough, and have enough known pairs from its first match
on; only such blocks are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import saved
from larder.llm.words import lists, phrase_hash, shingles, word_hashes, words

#: Phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of common notices, and the label of the license.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this work is licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at http www apache org licenses license 2 0",
        "apache-2",
    ),
    (
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied",
        "apache-2",
    ),
    ("under the gnu lesser general public license", "lgpl"),
    ("under the gnu affero general public license", "agpl"),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "isc",
    ),
    (
        "permission is granted to anyone to use this software for any purpose including commercial applications "
        "and to alter it and redistribute it freely subject to the following restrictions",
        "zlib",
    ),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)


def _pairs(text: str) -> np.ndarray:
    return np.unique(phrase_hash(word_hashes(text), 2))


def _pair_counts(known: np.ndarray):
    def count(batches):
        for batch in batches:
            for w in words(batch.column(0)):
                h = shingles(w, 2)[1]
                h, n = np.unique(h[np.isin(h, known)], return_counts=True)
                yield pa.RecordBatch.from_pydict({"h": h.view(np.int64), "n": n})

    return count


def _scanned(known: np.ndarray, rank: np.ndarray, prefix: np.ndarray, phrases: list[np.ndarray]):
    """Per document its words, the places of each phrase, and the blocks that
    hold a prefix pair: how many distinct pairs, and those known from notices, the
    rarest first.  ``rank`` gives the order of the sorted pairs ``known``."""

    def scan(batches):
        for batch in batches:
            for w in words(batch.column(1)):
                bounds = w.offsets
                line = np.concatenate(([0], np.cumsum(w.data == 10)))[w.start]
                paragraph = np.cumsum(np.diff(line, prepend=0) > 1)
                places = []
                for p in phrases:
                    at = np.arange(max(0, len(w.hash) - len(p) + 1))
                    for j, h in enumerate(p):
                        at = at[w.hash[at + j] == h]
                    places.append(at[w.row[at] == w.row[at + len(p) - 1]])
                at = np.concatenate([np.zeros(0, np.int64), *places])
                kind = np.repeat(np.arange(len(phrases)), np.array([len(x) for x in places], np.int64))
                order = np.lexsort((at, w.row[at]))
                at, kind = at[order], kind[order]
                base = pa.StructArray.from_arrays([pa.array(at - bounds[w.row[at]]), pa.array(kind.astype(np.int32))], names=["pos", "phrase"])

                first, h = shingles(w, 2)
                same = paragraph[first] == paragraph[first + 1]
                first, h = first[same], h[same]
                # A paragraph may seem to go on in the next text, so a block is known by row and paragraph.
                start = np.flatnonzero(np.diff(np.stack((w.row[first], paragraph[first])), prepend=-1).any(axis=0))
                end = np.append(start[1:], len(first))
                rows, blocks = [], []
                for b in np.unique(np.searchsorted(start, np.flatnonzero(np.isin(h, prefix)), side="right") - 1):
                    own = np.unique(h[start[b] : end[b]])
                    rows.append(w.row[first[start[b]]])
                    own_known = own[np.isin(own, known)]
                    own_known = own_known[np.argsort(rank[np.searchsorted(known, own_known)])]
                    blocks.append({"size": len(own), "pairs": own_known.view(np.int64).tolist()})
                block = pa.array(blocks, pa.struct([("size", pa.int32()), ("pairs", pa.list_(pa.int64()))]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(w.first, w.rows), pa.array(w.counts.astype(np.int64)), lists(base, np.bincount(w.row[at], minlength=w.rows)),
                        lists(block, np.bincount(np.array(rows, dtype=np.int64), minlength=w.rows)),
                    ],
                    names=["doc_id", "n_words", "places", "blocks"],
                )

    return scan


def possible_matches(blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Blocks (``size, pairs``) with the notices that they may contain.

    Both lists of pairs have the rarest first.  Up to the first pair that they
    share nothing else is shared, so what follows must suffice.
    """
    left = F.size("pairs") - F.col("at")
    return (
        blocks.select("*", F.posexplode("pairs").alias("at", "pair")).join(F.broadcast(wanted), "pair")
        .filter((F.col("size") >= F.col("need")) & (F.least(left, F.size("wording") - F.col("place")) >= F.col("need")))
    )


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Per document: ``doc_id, n_words``, the phrases found (``n_base`` places,
    ``first_word`` and ``last_word`` at which the first and last begin,
    ``base_labels``), ``labels`` (also those of matching blocks) and ``score``,
    1 where a phrase stands, else the largest share of a notice in one block.

    Null and empty texts have no words and no labels.  Rows are judged one by
    one, so repeated rows get equal results.  ``phrases`` and ``notices`` go to
    every task; they are meant to be short, hand-kept lists.
    """
    spark = docs.sparkSession
    key = docs.schema["doc_id"].dataType.simpleString()
    sets = [_pairs(text) for text, _ in notices]
    known = np.unique(np.concatenate(sets))
    counted = docs.select("text").mapInArrow(_pair_counts(known), "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    seen = {r["h"]: r["n"] for r in counted.collect()}  # at most one row per pair of the notices
    in_order = lambda hashes: sorted(hashes.view(np.int64).tolist(), key=lambda h: (seen.get(h, 0), h))
    rank = np.empty(len(known), np.int64)
    rank[np.searchsorted(known, np.array(in_order(known), np.int64).view(np.uint64))] = np.arange(len(known))
    table = []
    for number, (own, (_, label)) in enumerate(zip(sets, notices)):
        rare_first = in_order(own)
        need = math.ceil(threshold * len(own) - 1e-9)
        table += [(h, number, label, place, need, rare_first) for place, h in enumerate(rare_first[: len(own) - need + 1])]
    wanted = spark.createDataFrame(table, "pair long, notice int, label string, place int, need int, wording array<long>")
    prefix = np.array([r[0] for r in table], dtype=np.int64).view(np.uint64)
    named = list(phrases.items())
    read = docs.select("doc_id", "text").mapInArrow(
        _scanned(known, rank, prefix, [word_hashes(p) for p, _ in named]),
        f"doc_id {key}, n_words long, places array<struct<pos:long,phrase:int>>, blocks array<struct<size:int,pairs:array<long>>>",
    )
    read = saved(read.withColumn("row", F.monotonically_increasing_id()), "license-blocks")
    overlap = F.size(F.array_intersect("pairs", "wording"))
    close = (
        possible_matches(read.select("row", F.explode("blocks").alias("b")).select("row", "b.size", "b.pairs"), wanted)
        .withColumn("share", overlap / F.size("wording"))
        .filter(overlap >= F.col("need"))
        .groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    )
    labels = F.array(*[F.lit(label) for _, label in named]).cast("array<string>")
    base = F.array_distinct(F.transform("places", lambda p: F.get(labels, p["phrase"])))
    text = lambda a: F.array_join(F.array_sort(a), ",")
    none = F.array().cast("array<string>")
    return read.join(close, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.pos").alias("first_word"), F.array_max("places.pos").alias("last_word"),
        text(base).alias("base_labels"), text(F.array_union(base, F.coalesce("more", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
