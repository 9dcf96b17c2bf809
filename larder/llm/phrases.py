"""Phrases whose words stand together more often than chance, per language.

Phrases are counted level by level: words first, then pairs of frequent words,
then longer phrases all of whose pairs are frequent, so only few phrases need
a counter.  Counters live in quotient filters.  A phrase is the packed ids of
its words; an invertible permutation spreads these numbers evenly, and its
upper bits, the quotient, name the run that a counter belongs to.  A run keeps
only the remainders, sorted, with their counts, so nothing is lost and the
filters of all tasks are merged run by run.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.bits import hash_filter, may_hold
from larder.llm.ranking import first_rows
from larder.llm.storage import saved
from larder.llm.words import Words, mixed, words

LONGEST = 5
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD = ~(BREAKS | np.isin(np.arange(256), [0x20, 0x09]))
TASK_ENTRIES = 1_500_000  # counters that a task holds at once
RUN_ENTRIES = 500_000  # most counters that all tasks together put into one run


def _texts(w: Words, at: np.ndarray) -> pa.Array:
    """The words at the given places."""
    ends = np.column_stack((w.start, w.end)).ravel().astype(np.int64)
    between = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(0, len(ends) - 1), [None, pa.py_buffer(ends), pa.py_buffer(w.data)])
    return between.take(pa.array(2 * at)).cast(pa.large_string()).cast(pa.string())


def _ids(w: Words, langs: pa.Array) -> np.ndarray:
    """Ids of the words of one part; each language has its own."""
    names = langs.slice(w.first, w.rows).dictionary_encode()
    salt = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "big") for n in names.dictionary.to_pylist()], np.uint64)
    return mixed(w.hash + np.repeat(salt[names.indices.to_numpy()], w.counts)) if len(w.hash) else w.hash


def _vocabulary(batches):
    for batch in batches:
        for w in words(batch.column(1), WORD, 4 << 20):
            ids, at, n = np.unique(_ids(w, batch.column(0)), return_index=True, return_counts=True)
            lang = batch.column(0).take(pa.array(w.row[at] + w.first))
            yield pa.RecordBatch.from_arrays([lang, pa.array(ids.view(np.int64)), _texts(w, at), pa.array(n)], names=["lang", "id", "word", "n"])


def permuted(keys: np.ndarray) -> np.ndarray:
    """One phrase per row, one word id per column: the first id is shifted by a
    hash of the others."""
    shift = np.zeros(len(keys), np.uint64)
    for column in keys.T[:0:-1]:
        shift = mixed(shift + column)
    return np.column_stack((keys[:, 0] + shift, keys[:, 1:]))


def restored(keys: np.ndarray) -> np.ndarray:
    """The word ids that ``permuted`` made ``keys`` of."""
    back = permuted(np.column_stack((np.zeros(len(keys), np.uint64), keys[:, 1:])))
    return np.column_stack((keys[:, 0] - back[:, 0], keys[:, 1:]))


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys without repeats, with the sums of their counts."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys[:, 0], kind="stable")
    keys, n = keys[order], n[order]
    new = keys[1:] != keys[:-1]
    if (new[:, 1:].any(axis=1) & ~new[:, 0]).any():  # one first number, different others
        order = np.lexsort(keys.T[::-1])
        keys, n = keys[order], n[order]
        new = keys[1:] != keys[:-1]
    first = np.flatnonzero(np.concatenate(([True], new.any(axis=1))))
    return keys[first], np.add.reduceat(n, first)


def packed(keys: np.ndarray, n: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted counters as runs, one for each quotient of ``bits`` bits."""
    quotient = (keys[:, 0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    rest = np.column_stack((keys[:, 0] << np.uint64(bits), keys[:, 1:])).astype(">u8").view(np.uint8)
    rest = np.delete(rest, np.arange(8 - bits // 8, 8), axis=1)
    first = np.flatnonzero(np.diff(quotient, prepend=-1))
    ends = np.append(first, len(keys))
    remainders = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends * rest.shape[1]), pa.py_buffer(np.ascontiguousarray(rest))])
    counts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(n, pa.int64()))
    length = np.full(len(first), keys.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(length, pa.int32()), pa.array(quotient[first]), remainders.cast(pa.binary()), counts], names=["length", "quotient", "remainders", "counts"])


def unpacked(quotient: int, remainders: bytes, length: int, bits: int) -> np.ndarray:
    """The keys of one run."""
    lost = bits // 8
    rest = np.frombuffer(remainders, np.uint8).reshape(-1, 8 * length - lost)
    whole = np.insert(rest, [8 - lost] * lost, 0, axis=1) if lost else rest
    keys = np.ascontiguousarray(whole).view(">u8").astype(np.uint64)
    if bits:
        keys[:, 0] = keys[:, 0] >> np.uint64(bits) | np.uint64(quotient) << np.uint64(64 - bits)
    return keys


def _phrases(lengths: range, known: np.ndarray, bits: int):
    """Filters that count the phrases of the given lengths.  ``known`` tells
    which words, for pairs, or which pairs, for longer phrases, are frequent."""

    def count(batches):
        held: dict[int, list] = {k: [] for k in lengths}
        size = dict.fromkeys(lengths, 0)

        def merged(k):
            keys, n = (np.concatenate(x) for x in zip(*held[k]))
            held[k] = []
            keys, n = summed(keys, n)
            held[k], size[k] = [(keys, n)], len(keys)
            return keys, n

        for batch in batches:
            for w in words(batch.column(1), WORD):
                ids = _ids(w, batch.column(0))
                piece = np.cumsum(BREAKS[w.data], dtype=np.int32)[w.start]
                joined = (w.row[1:] == w.row[:-1]) & (piece[1:] == piece[:-1])
                if lengths[0] == 2:
                    frequent = may_hold(known, ids)
                    joined &= frequent[1:] & frequent[:-1]
                else:
                    at = np.flatnonzero(joined)
                    joined[at] = may_hold(known, permuted(np.column_stack((ids[at], ids[at + 1])))[:, 0])
                run = np.concatenate(([0], np.cumsum(joined)))
                for k in lengths:
                    at = np.flatnonzero(run[k - 1 :] - run[: len(run) - k + 1] == k - 1) if len(ids) >= k else np.zeros(0, np.int64)
                    if len(at):
                        held[k].append((permuted(np.column_stack([ids[at + j] for j in range(k)])), np.ones(len(at), np.int64)))
                        size[k] += len(at)
                    if size[k] > 2 * TASK_ENTRIES and len(merged(k)[0]) > TASK_ENTRIES:
                        yield packed(*held[k][0], bits)
                        held[k], size[k] = [], 0
        for k in lengths:
            if held[k]:
                yield packed(*merged(k), bits)

    return count


def _merged(least: int, bits: int):
    """One run of all filters: its phrases that occur ``least`` times."""

    def merge(table: pa.Table) -> pa.Table:
        length = table["length"][0].as_py()
        runs = [unpacked(q.as_py(), r.as_py(), length, bits) for q, r in zip(table["quotient"], table["remainders"])]
        keys, n = summed(np.concatenate(runs), table["counts"].combine_chunks().flatten().to_numpy())
        keys, n = keys[n >= least], n[n >= least]
        ids = pa.array(restored(keys).view(np.int64).ravel()) if len(keys) else pa.array([], pa.int64())
        return pa.table({"ids": pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * length, pa.int32()), ids), "n": pa.array(n, pa.int64()), "head": pa.array(keys[:, 0].view(np.int64))})

    return merge


def _cut_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down; exact beyond 64 bits."""
    whole = [c.cast("decimal(19,0)") for c in (a, n, left, right)]
    over, under = (whole[0] * whole[1]).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), whole[2] * whole[3]
    return F.call_function("div", over.cast("decimal(38,0)"), under.cast("decimal(38,0)"))


def collocations(docs: DataFrame, least: int = 100, k: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``k`` phrases of 2 to 5 words
    of each language whose words attract each other most.

    Words are runs without white space and ``.,;:!?``; a phrase does not run
    across such a mark or a line end.  ``a`` is how often the phrase occurs,
    ``least`` times at least, ``n`` how many words the language has.  Each way
    to cut the phrase in two, occurring ``l`` and ``r`` times, gives ``1000 * a * n
    / (l * r)``; the lowest, rounded down, is the score.  A phrase that always
    stands within one longer phrase is left out.  A null language counts as
    ``und``, a null text as empty; repeated rows count each.  Texts are read
    whole.  Words are told apart by 64-bit ids, which is checked.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).cast("string").alias("lang"), "text")
    vocabulary = saved(
        texts.mapInArrow(_vocabulary, "lang string, id long, word string, n long").groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "words"
    )
    if vocabulary.groupBy("id").agg(F.count("*").alias("words"), F.sum("n").alias("n")).filter(f"words > 1 and n >= {least}").limit(1).count():
        raise ValueError("two words have the same id")
    total = vocabulary.agg(F.sum("n")).first()[0] or 0
    bits = min(40, max(0, math.ceil(math.log2(max(1, total / RUN_ENTRIES)))))
    frequent = vocabulary.filter(F.col("n") >= least)
    runs = "length int, quotient long, remainders binary, counts array<long>"

    def counted(lengths: range, known: np.ndarray) -> DataFrame:
        filters = texts.mapInArrow(_phrases(lengths, known, bits), runs)
        return saved(filters.groupBy("length", "quotient").applyInArrow(_merged(least, bits), "ids array<long>, n long, head long"), "phrases")

    pairs = counted(range(2, 3), hash_filter(frequent, "id"))
    longer = counted(range(3, LONGEST + 1), hash_filter(pairs, "head"))
    phrases = pairs.union(longer).select("ids", F.col("n").alias("a"))
    counts = phrases.union(frequent.select(F.array("id"), "n"))

    within = phrases.filter("size(ids) > 2").select(F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), "a")
    alone = phrases.join(within.distinct(), ["ids", "a"], "left_anti")  # a longer phrase never occurs more often

    named = (
        alone.select("ids", "a", F.posexplode("ids").alias("at", "id")).join(frequent.select("id", "lang", "word"), "id")
        .groupBy("ids", "a").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"), F.first("lang").alias("lang"))
    )
    cuts = named.join(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")), "lang").withColumn("cut", F.explode(F.expr("sequence(1, size(ids) - 1)")))
    cuts = cuts.withColumns({"head": F.expr("slice(ids, 1, cut)"), "tail": F.expr("slice(ids, cut + 1, size(ids))")})
    cuts = cuts.join(counts.select(F.col("ids").alias("head"), F.col("a").alias("l")), "head").join(counts.select(F.col("ids").alias("tail"), F.col("a").alias("r")), "tail")
    weakest = F.min(F.struct(_cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    ranked = first_rows(scored, "lang", [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], k)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
