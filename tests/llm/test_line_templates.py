"""Boilerplate lines against a plain version of the same rules.  All texts are
made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest

from larder.llm import templates

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan willow ash aspen beech box holly lime plum yew".split()
NAMES = "Anna Bela Carl Dora Emil Fay Gus Hana Ivo Jo Kim Lea Max Nia Otto Pia Quin Rosa Sam Tia Uma Vic Wim Xia Yan Zoe".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def cleaned(spark, texts, **options):
    return [r.text for r in sorted(templates.without_boilerplate(docs(spark, texts), **options).collect(), key=lambda r: r.doc_id)]


def plain(texts, least_docs, passage_words):
    """The lines that recur, told without hashes, samples or tables."""
    def masked(line):
        w = line.lower().split()
        fields = [any(c.isdigit() for c in x) for x in w]
        return ["#" if f and 2 * sum(fields) <= len(w) else x for x, f in zip(w, fields)]

    own = {t: [masked(line) for line in t.split("\n")] for t in set(texts) if t}
    def shingles(t):
        w = [x for line in own[t] for x in line]
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))}
    held = Counter(s for t in own for s in shingles(t))
    weight = {}
    for t in own:
        s = sorted((held[x] for x in shingles(t)), reverse=True)
        weight[t] = 1 / s[math.ceil(len(s) * 2 / 3 - 1e-9) - 1]
    need = lambda n: 2 if n >= passage_words else least_docs

    def places(w):
        lead = min(len(w), max(2, len(w) // 8))
        cells, rest = min(16, len(w) - lead), len(w) - lead
        groups = defaultdict(list)
        for i, x in enumerate(w[lead:]):
            groups[i * cells // rest].append(x)
        leaf = (len(w), *w[:lead])
        return [leaf] + [(leaf, i, *g) for i, g in groups.items()]

    seen = defaultdict(float)
    for t, lines in own.items():
        for w in {tuple(w) for w in lines if w}:
            for p in places(list(w)):
                seen[p] += weight[t]
    def template(w):
        p = places(w)
        fixed = [x for x in p if seen[x] >= need(len(w)) - 1e-6]
        return tuple(fixed) if len(fixed) == len(p) or len(fixed) >= max(4, 0.7 * len(p)) else None
    count = defaultdict(float)
    for t, lines in own.items():
        for x in {template(w) for w in lines if w} - {None}:
            count[x] += weight[t]
    return [t and "\n".join(line for line, w in zip(t.split("\n"), own[t]) if not w or count[template(w)] < least_docs - 1e-6) for t in texts]


@pytest.mark.parametrize("line", [
    "Share this", "Menu", "Read more stories by {name} here", "Subscribe to our newsletter for daily news about trees and woods",
    "Posted by {name} in the {part} section of our paper", "Page {i} of this site was printed for you",
])
def test_boilerplate_goes_from_short_texts(spark, line):
    rng = random.Random(1)
    own = [prose(rng, 8) for _ in range(20)]
    texts = [f"{o}\n{line.format(name=NAMES[i], part=WORDS[i], i=i)}" for i, o in enumerate(own)]
    assert cleaned(spark, texts) == own


def test_copies_and_near_copies_keep_their_text(spark):
    rng = random.Random(2)
    base = [prose(rng, 12) for _ in range(10)]
    near = []
    for i in range(40):
        lines = list(base)
        lines[i % 10] += f" {NAMES[i % 26]}"
        near.append("\n".join(lines))
    texts = near + ["\n".join(base)] * 30 + [None, "", "\n\n"]
    assert cleaned(spark, texts) == texts


def test_one_of_few_texts_keeps_a_shared_passage(spark):
    rng = random.Random(3)
    passage = prose(rng, 60)
    few = [f"{prose(rng, 90)}\n{passage}" for _ in range(4)]
    got = cleaned(spark, few)
    assert sorted(passage in t for t in got) == [False] * 3 + [True]
    many = [f"{prose(rng, 90)}\n{passage}" for _ in range(12)]
    assert not any(passage in t for t in cleaned(spark, many))


def test_equals_the_plain_version(spark):
    rng = random.Random(4)
    forms = ["Read more by {} in our evening paper", "Share this with {}", "All {} rights are reserved by the owners", "Tags", "It was {} that day"]
    texts = []
    for i in range(150):
        lines = [prose(rng, rng.randrange(1, 7)) for _ in range(rng.randrange(1, 3))]
        lines += [rng.choice(forms).format(rng.choice(NAMES[: rng.choice((2, 26))])) for _ in range(rng.randrange(3))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += texts[:20] + [t + " more" for t in texts[:20]] + [None, ""]
    # Texts this short are sampled whole.
    assert max(len((t or "").split()) for t in texts) <= templates.SAMPLE + 2
    expected = plain(texts, 5, 50)
    assert cleaned(spark, texts, least_docs=5) == expected
    assert 50 < sum(a != b for a, b in zip(texts, expected)) < 190


def test_empty_table(spark):
    assert cleaned(spark, []) == []
