"""Removing boilerplate lines by a tree of log templates.

As in parsers of log files, a line goes down a tree of fixed depth: first by
its number of words, then by its leading words.  In the leaf it reaches, the
words that many texts have at one place are fixed there and all others are
fields that vary.  What stays fixed is the line's template, and lines whose
template recurs across different texts are dropped.

Copies of a text repeat all of its lines without making them boilerplate.  So
texts are weighed: one whose wording mostly stands in n texts counts as one
n-th, and a family of copies counts about once.  Words with digits are fields
everywhere, except in lines that mostly consist of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.bits import hash_filter, may_hold
from larder.llm.storage import saved, sent_if_small
from larder.llm.words import SPACED, STEP, Words, lists, mixed, phrase_hash, words

LEADING = 2  # words on the way down the tree; an eighth of long lines
CELLS = 16  # places told apart behind them; several words share one in long lines
SAMPLE = 32  # three-word shingles by which copies of a text are told
SHARED = 2 / 3  # of the sample, found in n texts: the text has n copies
FIXED = 0.7  # of a template's places
FEWEST_FIXED = 4  # places, where others vary


class Lines:
    """The lines with words of some texts, each with the leaf it reaches and a
    hash for each place in it; the first place holds the leading words."""

    def __init__(self, w: Words):
        breaks = np.concatenate(([0], np.cumsum(w.data == 10)))
        line = breaks[w.start]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (w.row[1:] != w.row[:-1])
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(line)))
        of = np.repeat(np.arange(len(first)), n)
        place = np.arange(len(line)) - first[of]

        digits = np.concatenate(([0], np.cumsum((w.data >= 48) & (w.data <= 57))))
        field = digits[w.end] > digits[w.start]
        worded = 2 * np.bincount(of, field, minlength=len(first)) <= n
        self.word = np.where(field & worded[of], np.uint64(1), w.hash)

        leading = np.minimum(n, np.maximum(LEADING, n // 8))
        cells = np.minimum(CELLS, n - leading)
        cell = np.where(place < leading[of], 0, 1 + (place - leading[of]) * cells[of] // np.maximum(1, n - leading)[of])
        start = np.flatnonzero(new | (np.diff(cell, prepend=0) != 0))
        placed = mixed(self.word + mixed(place.astype(np.uint64) * np.uint64(STEP)))
        sums = np.add.reduceat(placed, start) if len(start) else placed
        self.cells = cells + 1
        self.leaf = mixed(sums[cell[start] == 0] + n.astype(np.uint64))
        self.places = mixed(sums + self.leaf[of[start]] * np.uint64(3) + cell[start].astype(np.uint64))
        self.row, self.n, self.of_place = w.row[first], n, of[start]
        self.number = breaks[w.start[first]] - breaks[w.text_start[self.row]]


def _leaves(batches):
    """Each leaf with the number of texts of this part that reach it."""
    for batch in batches:
        for w in words(batch.column(0), SPACED):
            x = Lines(w)
            _, once = np.unique(np.stack((x.row.astype(np.uint64), x.leaf)), axis=1, return_index=True)
            leaf, at, texts = np.unique(x.leaf[once], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"leaf": leaf.view(np.int64), "words": x.n[once][at], "texts": texts})


def _sample(w: Words, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's smallest shingles; shorter texts have one."""
    shingle = phrase_hash(word, 3)
    inside = w.row[: len(shingle)] == w.row[2:]
    counts = w.counts
    short = np.flatnonzero((counts > 0) & (counts < 3))
    ends = w.offsets[short + 1] - 1
    whole = mixed(word[w.offsets[short]] * np.uint64(STEP) + np.where(counts[short] == 2, word[ends], np.uint64(0)))
    row, h = np.concatenate((w.row[: len(shingle)][inside], short)), np.concatenate((shingle[inside], whole))
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    row, h = row[new], h[new]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < SAMPLE
    return row[keep], h[keep]


def _candidates(wanted: np.ndarray):
    """Lines whose leaf may be one of the wanted, by their number in the text,
    with the hashes of their places; and as line -1 the sample of each text."""

    def rows(batches):
        for batch in batches:
            for w in words(batch.column(1), SPACED):
                x = Lines(w)
                keep = may_hold(wanted, x.leaf)
                whole = np.add.reduceat(x.places, np.flatnonzero(np.diff(x.of_place, prepend=-1))) if len(x.n) else x.leaf
                again = np.ones(len(x.n), bool)
                again[np.unique(np.stack((x.row.astype(np.uint64), whole)), axis=1, return_index=True)[1]] = False
                row, h = _sample(w, x.word)
                texts, sampled = np.unique(row, return_counts=True)
                places = np.concatenate((x.places[keep[x.of_place]], h))
                size = np.concatenate((x.cells[keep], sampled))
                none = np.zeros(len(texts), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.concatenate((x.row[keep], texts)) + w.first)),
                        pa.array(np.concatenate((x.number[keep], none - 1)).astype(np.int32)), pa.array(np.concatenate((x.n[keep], none)).astype(np.int32)),
                        pa.array(np.concatenate((again[keep], none > 0))), lists(pa.array(places.view(np.int64)), size),
                    ],
                    names=["print", "line", "words", "again", "places"],
                )

    return rows


def _copies(samples: DataFrame) -> DataFrame:
    """``print, copies`` of texts that mostly consist of what other texts hold."""
    shingles = samples.select("print", F.size("places").alias("size"), F.explode("places").alias("h"))
    shared = saved(shingles.groupBy("h").agg(F.count("*").alias("texts")).filter("texts > 1"), "shared-shingles")
    found = shingles.join(sent_if_small(shared), "h").groupBy("print").agg(F.first("size").alias("size"), F.sort_array(F.collect_list("texts"), asc=False).alias("texts"))
    copies = F.get("texts", F.ceil(F.col("size") * SHARED - 1e-9).cast("int") - 1)
    return saved(found.select("print", copies.alias("copies")).filter("copies > 1"), "text-copies")


def recurring_lines(docs: DataFrame, least_docs: int, passage_words: int) -> DataFrame:
    """``print, line``: the lines to drop from the texts with these hashes."""
    enough = lambda count: F.round(count, 6) >= F.when(F.col("words") >= passage_words, 2).otherwise(least_docs)
    leaves = docs.select("text").mapInArrow(_leaves, "leaf long, words long, texts long").groupBy("leaf").agg(F.max("words").alias("words"), F.sum("texts").alias("texts"))
    wanted = hash_filter(saved(leaves.filter(enough(F.col("texts"))), "reached-leaves"), "leaf")
    schema = "print long, line int, words int, again boolean, places array<long>"
    read = docs.select(F.xxhash64("text").alias("print"), "text").mapInArrow(_candidates(wanted), schema)
    read = saved(read.dropDuplicates(["print", "line"]), "template-lines")

    copies = _copies(read.filter("line < 0"))
    lines = read.filter("line >= 0").join(sent_if_small(copies), "print", "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1)))
    placed = lines.select("print", "line", "words", "again", "weight", F.size("places").alias("size"), F.explode("places").alias("place"))
    fixed = placed.filter("not again").groupBy("place").agg(F.max("words").alias("words"), F.sum("weight").alias("texts")).filter(enough(F.col("texts")))
    fixed = saved(fixed.select("place"), "fixed-places")
    n = F.count("*")
    templates = (
        placed.join(sent_if_small(fixed), "place").groupBy("print", "line")
        .agg(F.bit_xor("place").alias("template"), n.alias("fixed"), *[F.first(c).alias(c) for c in ("words", "weight", "size")])
        .filter((F.col("fixed") == F.col("size")) | ((F.col("fixed") >= FIXED * F.col("size")) & (F.col("fixed") >= FEWEST_FIXED)))
    )
    templates = saved(templates.select("print", "line", "template", "words", "weight"), "line-templates")
    recurring = (
        templates.groupBy("template", "print").agg(F.max("words").alias("words"), F.first("weight").alias("weight"))
        .groupBy("template").agg(F.max("words").alias("words"), F.sum("weight").alias("texts"), F.min("print").alias("keeper"))
        .filter(enough(F.col("texts")))
        # A passage that only a few texts share is no boilerplate: one keeps it.
        .select("template", F.when(F.round("texts", 6) < least_docs, F.col("keeper")).alias("keeper"))
    )
    recurring = saved(recurring, "recurring-templates")
    return templates.join(sent_if_small(recurring), "template").filter("keeper is null or keeper <> print").select("print", "line")


def without_boilerplate(docs: DataFrame, least_docs: int = 10, passage_words: int = 50) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and the columns
    ``lines`` and ``dropped_lines``.

    A line goes when ``least_docs`` different texts hold its template.  Of a
    line of ``passage_words`` words or more that fewer texts hold, but two at
    least, one text keeps it.  Copies and near copies of a text count about
    once, so their own lines stay.

    Null texts stay null, and empty ones empty.  Rows with equal texts are
    treated alike.  Texts are read whole; a very long one takes memory in
    proportion to its length in the task that reads it.
    """
    lines = recurring_lines(docs, least_docs, passage_words)
    hit = saved(lines.groupBy(F.col("print").alias("_print")).agg(F.collect_set("line").alias("_drop")), "boilerplate")
    # The lists count, too, when the table is to be sent to every task.
    size = hit.agg(F.sum(F.size("_drop") + 3)).first()[0] or 0
    all_lines = F.split("text", "\n", -1)
    kept = F.filter(all_lines, lambda x, i: ~F.array_contains("_drop", i))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(F.broadcast(hit) if size <= 2_000_000 else hit, F.xxhash64("text") == F.col("_print"), "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size(all_lines), F.lit(0)).alias("lines"), F.coalesce(F.size("_drop"), F.lit(0)).alias("dropped_lines"),
    )
