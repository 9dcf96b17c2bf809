"""License notices and misspelled terms against comparing everything.  All
texts and insults are made up for the tests."""

import random
import re

import pyarrow as pa

from larder.llm import licenses, toxicity
from larder.llm.words import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_matches_equal_comparing_letters():
    rng = random.Random(1)
    letters = "abößé😀"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    terms = sorted({word(rng.randrange(3, 8)) for _ in range(12)})
    stems = [s for s in sorted({word(4) for _ in range(4)}) if not any(t.startswith(s) for t in terms)]
    texts = [word(rng.randrange(1, 9)) for _ in range(3000)] + terms + ["größer", "x" * 50]
    for t in terms * 20:
        i = rng.randrange(len(t))
        texts.append(t[:i] + rng.choice(["", word(1), t[i] + word(1)]) + t[i + 1 :])
    texts = [t for t in texts if t]
    found = toxicity.Matcher(terms + [f"{s}*" for s in stems]).match(next(words(pa.array([" ".join(texts)]))))
    expected = [
        1 if t in terms or t.startswith(tuple(stems)) else 2 if any(len(x) >= 5 and one_edit_apart(t, x) for x in terms) else 0
        for t in texts
    ]
    assert found.tolist() == expected
    assert expected.count(2) > 50


def test_one_letter_beyond_ascii_is_one_edit():
    w = next(words(pa.array(["grosser grösser grssser größer"])))
    assert toxicity.Matcher(["grösser"]).match(w).tolist() == [2, 1, 2, 0]


def test_notices_equal_comparing_all_blocks(spark):
    rng = random.Random(2)
    pairs = lambda text: {tuple(w) for w in zip(*[WORD.findall(text.lower())[i:] for i in (0, 1)])}
    texts = []
    for _ in range(300):
        blocks = []
        for _ in range(rng.randrange(1, 4)):
            w = rng.choice(licenses.NOTICES)[0].split()
            for _ in range(rng.randrange(4)):
                w[rng.randrange(len(w))] = rng.choice(["tree", "software", "license"])
            cut = rng.randrange(len(w) // 3 + 1)
            blocks.append(" ".join(w[cut:] if rng.random() < 0.5 else w))
        texts.append("\n\n".join(blocks))
    texts += [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_notices(docs, phrases={}).collect()}
    for i, text in enumerate(texts):
        labels = {
            label for notice, label in licenses.NOTICES for block in (text or "").split("\n\n")
            if len(pairs(notice) & pairs(block)) >= 0.8 * len(pairs(notice)) - 1e-9
        }
        assert got[i] == ",".join(sorted(labels)), text


def test_blocks_with_too_little_after_the_first_match_are_not_compared(spark):
    wanted = spark.createDataFrame([(1, 0, "x", 0, 4, [1, 2, 3, 4, 5]), (2, 0, "x", 1, 4, [1, 2, 3, 4, 5])], "pair long, notice int, label string, place int, need int, wording array<long>")
    blocks = spark.createDataFrame([(0, 9, [1, 3, 4, 5]), (1, 9, [2, 4, 5]), (2, 9, [7, 8, 2, 4, 5]), (3, 3, [1, 3, 4, 5])], "id int, size int, pairs array<long>")
    assert [r.id for r in licenses.possible_matches(blocks, wanted).collect()] == [0]
