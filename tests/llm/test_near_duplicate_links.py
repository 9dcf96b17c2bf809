"""Links between near duplicates: how many rows they take."""

import numpy as np

from larder.llm import jaccard
from larder.llm.bits import BITS
from larder.operators.graph import linked_components


def test_links_of_a_family_do_not_grow_with_the_slots(spark):
    # Made up for this test: texts that differ from one another in one word.
    words = [f"w{i}" for i in range(400)]
    texts = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(0, 400, 4)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    marks = jaccard._part_marks(3, 90, 100, np.zeros((1 << BITS) // 8, np.uint8))
    cores = spark.sparkContext.defaultParallelism
    for slots in (1, 40 * cores):
        links = jaccard._sets_met(docs, marks, slots)
        found = links.collect()
        assert 99 <= len(found) <= 100 * min(slots, jaccard.TASKS_PER_CORE * cores)
        assert len({r["component"] for r in linked_components(links).collect()}) == 1


def test_links_that_are_left_out_connect_nothing_new():
    rng = np.random.default_rng(5)
    u, v = rng.integers(0, 300, (2, 250))
    u, v = np.maximum(u, v)[u != v], np.minimum(u, v)[u != v]

    def classes(u, v):
        label = np.arange(300)
        for _ in range(300):
            least = np.minimum(label[u], label[v])
            np.minimum.at(label, u, least)
            np.minimum.at(label, v, least)
        return label.tolist()

    few = jaccard._fewest(np.tile(u, 3), np.tile(v, 3))
    assert classes(*few) == classes(u, v)
    assert len(few[0]) <= len(u)
