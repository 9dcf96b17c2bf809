"""Toxicity scores from a learned lexicon, matched with spelling errors.

Terms and stems that stand in toxic documents, in many different contexts, and
hardly in others make the lexicon.  Its trie is intersected with Levenshtein
automata once, into one table of states; every word of a text then runs
through the table, so misspelled terms cost no more than others.  Each match is
weighed by the words around it: within quotation marks it is reported speech.
A logistic model over the counts gives the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.sampling import fixed_sample, remainder
from larder.llm.storage import saved
from larder.llm.words import Words, words

STEM_LETTERS = 4  # shortest stem
FUZZY_LETTERS = 5  # shorter terms must be spelled right
QUOTES = ('"', "“", "”", "„", "«", "»")
EXACT, FUZZY = 1, 2


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and for each byte and the end how many
    characters begin before it."""
    begins = (data & 0xC0) != 0x80
    number = np.concatenate(([0], np.cumsum(begins)))
    at = np.flatnonzero(begins)
    letters = data[at].astype(np.int32)
    long = np.flatnonzero(letters >= 0x80)
    size = np.diff(np.append(at, len(data)))[long]
    point = letters[long] & (0x7F >> size)
    for i in range(1, 4):
        more = np.flatnonzero(size > i)
        point[more] = (point[more] << 6) | (data[at[long[more]] + i] & 0x3F)
    letters[long] = point
    return letters, number


class Matcher:
    """A trie of whole terms and stems (ending in ``*``), that accepts whole
    terms with at most one letter added, left out or changed."""

    def __init__(self, terms: list[str]):
        children: list[dict[str, int]] = [{}]
        term, stem, fuzzy = set(), set(), set()
        for t in terms:
            text, node = t.removesuffix("*"), 0
            path = [0]
            for letter in text:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
                path.append(node)
            (stem if t.endswith("*") else term).add(node)
            if len(text) >= FUZZY_LETTERS and not t.endswith("*"):
                fuzzy.update(path)
        letters = sorted({letter for c in children for letter in c})
        self.letters = np.array([ord(letter) for letter in letters] + [0x110000])  # closed by what no text holds

        def closed(state: set[tuple[int, int]]) -> frozenset:
            """With letters of terms that the word leaves out."""
            return frozenset(state | {(c, 1) for n, e in state if e == 0 and n in fuzzy for c in children[n].values() if c in fuzzy})

        def step(state: frozenset, letter: str) -> frozenset:
            out = set()
            for n, e in state:
                if n in stem and e == 0:
                    return frozenset([(n, 0)])
                if letter in children[n]:
                    c = children[n][letter]
                    if e == 0 or c in fuzzy:
                        out.add((c, e))
                if e == 0 and n in fuzzy:  # one more letter, or another one
                    out.add((n, 1))
                    out |= {(c, 1) for c in children[n].values() if c in fuzzy}
            return closed(out)

        begin = closed({(0, 0)})
        number, queue, table = {begin: 0}, [begin], []
        for state in queue:
            line = []
            for letter in ["", *letters]:
                after = step(state, letter)
                if after not in number:
                    number[after] = len(queue)
                    queue.append(after)
                line.append(number[after])
            table.append(line)
        self.table = np.array(table, dtype=np.int32)
        self.accepts = np.array([
            EXACT if any(e == 0 and n in term | stem for n, e in s) else FUZZY if any(n in term and n in fuzzy for n, _ in s) else 0 for s in queue
        ], dtype=np.int8)

    def match(self, w: Words) -> np.ndarray:
        """0, ``EXACT`` or ``FUZZY`` for each word."""
        letters, number = _letters(w.data)
        place = np.searchsorted(self.letters, letters)
        letters = np.where(self.letters[place] == letters, place + 1, 0)
        begin = number[w.start]
        state, length = np.zeros(len(w.start), dtype=np.int32), number[w.end] - begin
        order = np.argsort(-length, kind="stable")
        many = np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), side="right")
        start, s = begin[order], state[order]
        for i, n in enumerate(many):
            s[:n] = self.table[s[:n], letters[start[:n] + i]]
        state[order] = s
        return self.accepts[state]


def _term_counts():
    """Terms of labelled texts: in toxic ones with a hash of their neighbours,
    so that copies of one text count once; in others, how many texts."""

    def count(batches):
        for batch in batches:
            toxic = np.array(batch.column(1)) == 1
            for w in words(batch.column(0)):
                bad = toxic[w.first + w.row] if len(w.row) else np.zeros(0, bool)
                near = np.concatenate(([np.uint64(0)], w.hash[:-1])) * np.uint64(3) + np.append(w.hash[1:], np.uint64(0)) if len(w.row) else w.hash
                _, once = np.unique(np.stack((w.row.astype(np.uint64), w.hash)), axis=1, return_index=True)
                keep = np.union1d(np.flatnonzero(bad), once[~bad[once]]).astype(np.int64)
                text = [w.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(w.start[keep], w.end[keep])]
                context = pa.array(np.where(bad[keep], near[keep], 0).view(np.int64) if len(keep) else [], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(text, pa.string()), context, pa.array(bad[keep])], names=["term", "context", "toxic"])

    return count


def learned_terms(sample: DataFrame, support: int = 5, purity: float = 0.97, most: int | None = 2000) -> tuple[list[str], list[str]]:
    """Terms and stems of toxic texts, and words near them that clean texts use.

    ``sample`` has ``text, toxic``.  A term needs ``support`` different contexts
    in toxic texts, and ``purity`` after weighing both kinds of text alike; the
    ``most`` frequent are kept, or all with ``None``.
    """
    balance = sample.agg(F.sum("toxic"), F.count("*")).first()
    weight = (balance[0] or 0) / max(1, balance[1] - (balance[0] or 0))
    found = sample.select("text", "toxic").mapInArrow(_term_counts(), "term string, context long, toxic boolean")
    counts = saved(
        found.filter("toxic").distinct().groupBy("term").agg(F.count("*").alias("bad"), F.lit(0).cast("long").alias("good"))
        .union(found.filter("not toxic").groupBy("term").agg(F.lit(0).cast("long"), F.count("*")))
        .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")),
        "term-counts",
    )
    pure = (F.col("bad") >= support) & (F.col("bad") >= purity * (F.col("bad") + weight * F.col("good"))) & (F.col("good") * 20 <= F.col("bad"))
    stems = (
        counts.withColumn("n", F.explode(F.sequence(F.lit(STEM_LETTERS), F.greatest(F.length("term") - 1, F.lit(STEM_LETTERS)))))
        .filter(F.col("n") < F.length("term")).groupBy(F.substring("term", F.lit(1), F.col("n")).alias("term"))
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("forms"))
        # A stem has several forms; a term with one rare by-form is no stem.
        .filter(pure & (F.col("forms") >= 3))
    )
    ordered = lambda df: df.orderBy(F.col("bad").desc(), "term")
    ranked = lambda df: [r["term"] for r in (ordered(df) if most is None else ordered(df).limit(most)).collect()]
    short: list[str] = []
    for s in sorted(ranked(stems), key=lambda s: (len(s), s)):
        if not s.startswith(tuple(short)):
            short.append(s)
    whole = [t for t in ranked(counts.filter(pure & (F.length("term") >= 3)))]
    terms = [t for t in whole if not t.startswith(tuple(short))] + [f"{s}*" for s in short]
    matcher = Matcher(terms)

    def near(batches):
        for batch in batches:
            for w in words(batch.column(0)):
                hit = w.row[matcher.match(w) == FUZZY]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(hit + w.first))], names=["term"])

    # One edit away from a few terms there is only a limited number of words.
    return terms, [r["term"] for r in counts.filter("good > 0").select("term").mapInArrow(near, "term string").distinct().collect()]


def _features(matcher: Matcher, fine: np.ndarray, window: int):
    """Per document the logarithms of its matches: right spelling and not, each
    outside and inside quotation marks, and matches per hundred words."""
    marks = [q.encode() for q in QUOTES]

    def features(batches):
        for batch in batches:
            for w in words(batch.column(1)):
                kind = matcher.match(w)
                kind[(kind == FUZZY) & np.isin(w.hash, fine)] = 0
                at = np.flatnonzero(kind)
                bounds, counts = w.offsets, np.zeros((w.rows, 4))
                for i in at:
                    r = w.row[i]
                    low, high = max(bounds[r], i - window), min(bounds[r + 1] - 1, i + window)
                    before = w.data[w.start[low] : w.start[i]].tobytes()
                    after = w.data[w.end[i] : w.end[high]].tobytes()
                    quoted = sum(before.count(m) for m in marks) % 2 == 1 and any(m in after for m in marks)
                    counts[r, 2 * (kind[i] == FUZZY) + quoted] += 1
                share = 100 * counts.sum(axis=1) / np.maximum(1, w.counts)
                x = np.log1p(np.column_stack((counts, share)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(w.first, w.rows), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), 5).cast(pa.list_(pa.float64()))], names=["doc_id", "x"]
                )

    return features


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights, the last for the constant, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def toxicity(docs: DataFrame, labels: DataFrame, parts: int = 3, held: int | None = 1, sample_rows: int = 20_000, threshold: float = 0.7, window: int = 8, most_terms: int | None = 2000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Learns from at most ``sample_rows`` rows of ``labels`` (``doc_id, toxic``)
    outside the held-out fold, or of all with ``held=None``, and matches the
    ``most_terms`` most frequent terms found in them (``None``: all).  The score
    depends on the text alone; null and empty texts have no matches and get the
    score of such texts.  Without any label every score is 0.5.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    is_held = F.lit(False) if held is None else F.coalesce(remainder("doc_id", parts) == held, F.lit(False))
    chosen = fixed_sample(labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic").filter(~is_held), "doc_id", sample_rows)
    chosen = saved(chosen, "toxicity-labels")
    # At most sample_rows rows of two numbers.
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    terms, fine = learned_terms(sample, most=most_terms)
    fine_hashes = np.concatenate([next(words(pa.array([t]))).hash for t in fine]) if fine else np.zeros(0, np.uint64)
    features = _features(Matcher(terms), fine_hashes, window)
    schema = f"doc_id {key}, x array<double>"
    rows = sample.select("doc_id", "text").mapInArrow(features, schema).join(F.broadcast(chosen), "doc_id").select("x", "toxic").collect()
    w = _logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float)) if rows else np.zeros(6)
    linear = F.aggregate(F.zip_with("x", F.array(*[F.lit(float(v)) for v in w[:-1]]), lambda a, b: a * b), F.lit(float(w[-1])), lambda a, b: a + b)
    score = 1 / (1 + F.exp(-linear))
    return docs.select("doc_id", "text").mapInArrow(features, schema).select(
        "doc_id", is_held.alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )
