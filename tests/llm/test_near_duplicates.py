import random

import pytest

from groundtime.llm import near_duplicates
from groundtime.llm.near_duplicates import _least_matches, near_duplicate_classes


def grams(text, n=5):
    words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, threshold=0.8):
    sets = [(i, grams(t)) for i, t in rows]
    links, parent = [0] * len(rows), list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and len(a & b) >= threshold * len(a | b):
                links[x] += 1
                links[y] += 1
                parent[root(x)] = root(y)
    lowest = {}
    for x, (i, _) in enumerate(sets):
        lowest[root(x)] = min(i, lowest.get(root(x), i))
    return sorted((i, lowest[root(x)], links[x]) for x, (i, _) in enumerate(sets))


def varied(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def result(frame):
    return sorted((r.doc_id, r.class_id, r.links) for r in frame.collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = []
    for size in (3, 8, 40, 200, 300):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [varied(rng, base, rng.choice([0, 0, 1, 2, 3, 4])) for _ in range(25)]
    texts += [texts[-1].upper().replace(" ", ", "), texts[-1], "", None, " ... ", "one", "one", "two words", "Two  words!"]
    rng.shuffle(texts)
    return [(7 * i % 1009, t) for i, t in enumerate(texts)]


def test_matches_brute_force(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(near_duplicate_classes(frame)) == brute_force(rows)


def test_groups_of_many_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 6)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(near_duplicate_classes(frame)) == brute_force(rows)


@pytest.mark.parametrize("exact", [False, True])
def test_edges_grow_with_a_group_and_not_with_its_square(spark, monkeypatch, exact):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 20)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    sizes = []
    for size in (200, 400):
        frame = spark.createDataFrame([(i, varied(rng, base, 1)) for i in range(size)], "id long, text string")
        prints = frame.mapInArrow(near_duplicates._fingerprints(5), near_duplicates._PRINT).selectExpr("doc_id id", "signature")
        sets = frame.selectExpr("id", "1L root", "1L copies", "text").mapInArrow(near_duplicates._sets(5), "id long, root long, copies long, grams binary")
        _, found = near_duplicates._compared(sets.select("root", "id"), sets.drop("root").join(prints, "id"), "root", 0.8, 1e-5, exact)
        sizes.append(found.where("id != other").count())
    assert sizes == [199, 399]


def test_a_group_larger_than_a_block(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    rows = [(i, varied(rng, base, 2)) for i in range(600)] + [(1000 + i, " ".join(base)) for i in range(30)]
    got = result(near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == brute_force(rows)


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_classes(frame).collect()), key=str) == [(4, 4, 1), (4, 4, 1), (None, None, 0)]
    assert near_duplicate_classes(frame.limit(0)).collect() == []


def test_posterior_bounds_grow_with_the_evidence():
    least = _least_matches(0.8, 1e-5)
    assert list(least) == [16, 32, 48, 64, 80, 96]
    assert all(m / k < 0.8 for k, m in least.items())
    assert [m / k for k, m in least.items()] == sorted(m / k for k, m in least.items())
