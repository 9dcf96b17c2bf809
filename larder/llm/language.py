"""Language of texts, also of texts that change language.

The script of a word's letters narrows the languages it can belong to.  Byte
trigrams score each word in each of those.  Viterbi's algorithm then labels
the words so that changing the language costs a fixed penalty, which yields
spans; the language of most letters is that of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.sampling import fixed_sample, remainder
from larder.llm.storage import saved
from larder.llm.words import Words, words

GRAM_BITS = 16
#: Scripts by the first byte of a character in UTF-8: first byte of the range, name.
SCRIPTS = (
    (0x00, "none"), (0x41, "latin"), (0x5B, "none"), (0x61, "latin"), (0x7B, "none"), (0xC3, "latin"), (0xCA, "other"), (0xCD, "greek"), (0xD0, "cyrillic"),
    (0xD5, "other"), (0xD7, "hebrew"), (0xD8, "arabic"), (0xDC, "other"), (0xE0, "indic"), (0xE1, "other"), (0xE3, "east asian"), (0xEA, "hangul"), (0xEE, "other"),
)
SCRIPT = np.searchsorted([b for b, _ in SCRIPTS], np.arange(256), side="right") - 1
_names = sorted({name for _, name in SCRIPTS}, key=lambda n: n != "none")
SCRIPT = np.array([_names.index(name) for _, name in SCRIPTS], dtype=np.int8)[SCRIPT]


def _grams(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram at each byte of each word, with its neighbours or a word
    end, the word it belongs to, and the script of each word."""
    length = w.end - w.start
    word = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(word)) + np.repeat(w.start - np.cumsum(length) + length, length)
    # Capital letters beyond ASCII that follow the byte C3.
    data = w.data.astype(np.uint32)
    accented = np.concatenate(([False], w.data[:-1] == 0xC3)) & (w.data >= 0x80) & (w.data <= 0x9E) if len(w.data) else np.zeros(0, bool)
    data[accented] += 32
    b = data[at]
    same = word[1:] == word[:-1]
    before, after = np.zeros_like(b), np.zeros_like(b)
    before[1:], after[:-1] = np.where(same, b[:-1], 0), np.where(same, b[1:], 0)
    code = (before << 16 | b << 8 | after) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
    script = np.maximum.reduceat(SCRIPT[w.data[at]], np.cumsum(length) - length) if len(length) else np.zeros(0, np.int8)
    return code.astype(np.int64), word, script


def _counts(langs: list[str]):
    def count(batches):
        grams, scripts = np.zeros((len(langs), 1 << GRAM_BITS), np.int64), np.zeros((len(langs), len(_names)), np.int64)
        for batch in batches:
            lang = np.array([langs.index(x) for x in batch.column(1).to_pylist()], dtype=np.int64)
            for w in words(batch.column(0)):
                code, word, script = _grams(w)
                own = lang[w.first + w.row]
                grams += np.bincount(own[word] << GRAM_BITS | code, minlength=grams.size).reshape(grams.shape)
                scripts += np.bincount(own * len(_names) + script, minlength=scripts.size).reshape(scripts.shape)
        yield pa.RecordBatch.from_pydict({"grams": [grams.tobytes()], "scripts": [scripts.tobytes()]})

    return count


def path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word of one text; a change costs ``penalty``."""
    best, back = scores[0].copy(), np.zeros(scores.shape, dtype=np.int64)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(best.argmax())
        moved = best[top] - penalty > best
        back[i] = np.where(moved, top, stay)
        best = np.where(moved, best[top] - penalty, best) + scores[i]
    out = np.empty(len(scores), dtype=np.int64)
    out[-1] = best.argmax()
    for i in range(len(scores) - 1, 0, -1):
        out[i - 1] = back[i, out[i]]
    return out


def spans(scores: np.ndarray, row: np.ndarray, rows: int, penalty: float) -> np.ndarray:
    """``path`` for many texts at once.

    Where no stretch of a text gains more than the penalty by another language,
    the language with the highest sum holds throughout, and no search is needed.
    """
    total = np.stack([np.bincount(row, c, minlength=rows) for c in scores.T], axis=1)
    out = total.argmax(axis=1)[row]
    gain = np.cumsum(scores - np.take_along_axis(scores, out[:, None], axis=1), axis=0)
    # Each text lies far below the one before, so a running minimum starts anew with it.
    gain -= (row * (2 * np.abs(gain).max(initial=0) + 1))[:, None]
    start = np.concatenate(([True], row[1:] != row[:-1]))
    low = np.concatenate((np.zeros((1, scores.shape[1])), gain[:-1]))
    step = scores - np.take_along_axis(scores, out[:, None], axis=1)
    low[start] = (gain - step)[start]
    mixed = np.unique(row[(gain - np.minimum.accumulate(low, axis=0) > penalty).any(axis=1)])
    first, last = np.searchsorted(row, mixed), np.searchsorted(row, mixed, side="right")
    for a, b in zip(first, last):
        out[a:b] = path(scores[a:b], penalty)
    return out


def _labelled(langs: list[str], logs: np.ndarray, allowed: np.ndarray, penalty: float):
    def label(batches):
        for batch in batches:
            for w in words(batch.column(1)):
                code, word, script = _grams(w)
                n = len(w.row)
                scores = np.stack([np.bincount(word, line[code], minlength=n) for line in logs], axis=1) if n else np.zeros((0, len(langs)))
                letters = np.bincount(word, minlength=n) * (script > 0)
                scores[script == 0] = 0
                can = allowed[:, script].T
                scores = np.where(can | ~can.any(axis=1)[:, None], scores, scores.min(axis=1, initial=0)[:, None] - penalty)
                share = np.zeros((w.rows, len(langs)))
                if n:
                    np.add.at(share, (w.row, spans(scores, w.row, w.rows, penalty)), letters)
                top = share.argmax(axis=1)
                score = share.max(axis=1) / np.maximum(1, share.sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(w.first, w.rows) for c in (0, 2)), pa.array([langs[t] for t in top], pa.string()), pa.array(score)], names=["doc_id", "letters", "lang_pred", "score"]
                )

    return label


def languages(docs: DataFrame, parts: int = 4, held: int = 2, sample_rows: int = 20_000, penalty: float = 12.0) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    Learns from at most ``sample_rows`` texts with a ``lang``, outside the
    held-out fold.  ``score`` is the share of letters in spans of the predicted
    language.  Texts that are null or have no letter are ``und``, score 0, as
    are all texts where no language could be learned.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    known = docs.filter("lang is not null and text is not null and doc_id is not null").filter(remainder("doc_id", parts) != held)
    chosen = saved(fixed_sample(known.select("doc_id"), "doc_id", sample_rows).distinct(), "language-sample-ids")
    sample = saved(known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang"), "language-sample")
    langs = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    is_held = F.coalesce(remainder("doc_id", parts) == held, F.lit(False)).alias("held_out")
    if not langs:
        return docs.select("doc_id", is_held, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = sample.coalesce(8).mapInArrow(_counts(langs), "grams binary, scripts binary").collect()
    grams, scripts = (sum(np.frombuffer(r[c], np.int64) for r in found).reshape(len(langs), -1) for c in ("grams", "scripts"))
    logs = np.log((grams + 0.5) / (grams.sum(axis=1, keepdims=True) + 0.5 * grams.shape[1]))
    logs -= logs.mean(axis=0)
    allowed = scripts > 0.001 * scripts.sum(axis=1, keepdims=True)
    read = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    out = read.mapInArrow(_labelled(langs, logs, allowed, penalty), f"doc_id {key}, letters boolean, lang_pred string, score double")
    return out.select("doc_id", is_held, F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
