import random
from itertools import combinations

import numpy as np

from groundtime.llm.decontamination import MASKS, benchmark_overlaps, best_stretch


def test_masks_find_every_run_of_15_with_three_replaced():
    for gone in combinations(range(15), 3):
        assert any(all(p + o not in gone for o in mask) for mask in MASKS for p in range(15 - mask[-1]))


def test_best_stretch():
    assert best_stretch(np.array([1, 0, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 0, 1], bool)) == (2, 9)
    assert best_stretch(np.zeros(3, bool))[1] == 0


def test_planted_passages_are_found_and_others_are_not(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(size)] for size in (15, 20, 30, 60, 12, 5)]
    docs, want = [], set()
    for i in range(300):
        words = [word() for _ in range(rng.randint(0, 200))]
        if i % 3 == 0:
            number = i // 3 % 6
            part = list(items[number])
            for k in rng.sample(range(4, len(part) - 4), min(2, len(part) // 15)):
                part[k] = "replaced"  # one or two words of the passage differ
            want.add((i, number, len(words)))
            words += part + [word() for _ in range(rng.randint(0, 9))]
        docs.append((i, ", ".join(words).title()))
    documents = spark.createDataFrame([*docs, (998, None), (999, "")], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([*((k, " ".join(t)) for k, t in enumerate(items)), (9, " ".join(items[0])), (10, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents, benchmark).collect()}
    assert got == {w[:2] for w in want}


def test_partial_passage_repeats_and_empty_tables(spark):
    item = " ".join(f"q{i}" for i in range(50))
    part = " ".join(f"q{i}" for i in range(20, 40))
    documents = spark.createDataFrame([(1, f"a b c {part} d"), (1, f"a b c {part} d"), (None, part), (2, "q1 q2")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {tuple(r) for r in benchmark_overlaps(documents, benchmark).collect()}
    assert got == {(1, 7, 3, 20), (None, 7, 0, 20)}
    assert benchmark_overlaps(documents.limit(0), benchmark).collect() == []
    assert benchmark_overlaps(documents, benchmark.limit(0)).collect() == []


def test_short_items_match_where_quoted_whole(spark):
    items = ["Why is the sky blue?", "name the largest moon of the planet saturn in one word", "two plus two", "a b c d e f g h"]
    texts = ["so why is the Sky blue today", "why is the sea blue", "x name the largest moon of the planet saturn in one word", "two plus two is four", "a b c d e f g h", "a b c d e f g"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in benchmark_overlaps(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert got == {(0, 0, 1, 5), (2, 1, 1, 11), (4, 3, 0, 8)}
