import random
import re

from groundtime.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[k : k + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def result(frame):
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in frame.collect()), key=str)


def random_rows(seed, count, vocabulary):
    rng = random.Random(seed)
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 40))] for _ in range(12)]
    rows = []
    for i in range(count):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(9)]
        rows.append((i * 3 % count, rng.choice([" ", "\n", " \t "]).join(words)))
    return rows


def test_matches_brute_force(spark):
    for seed, window, vocabulary in ((1, 13, "ä b c de f g h".split()), (2, 5, list("ab")), (3, 2, ["x", "yy"])):
        rows = random_rows(seed, 60, vocabulary) + [(900, None), (901, ""), (902, " \n "), (None, "a b " * 20)]
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        assert result(remove_repeats(frame, window)) == brute_force(rows, window)


def test_repeated_ids_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, "x", 5), (1, passage, "x", 5), (1, "other " + passage, "y", 6), (2, passage + " end", "z", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept_text string, `odd.name` long")
    out = remove_repeats(frame)
    assert out.columns == ["doc_id", "text", "odd.name", "n_words", "n_removed", "kept_text"]
    assert [(r.doc_id, r.n_removed) for r in out.orderBy("doc_id").collect()] == [(1, 0), (1, 0), (1, 0), (2, 20)]


def test_keeps_white_space_when_asked(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    rows = [(1, passage), (2, f"Title\n\n{passage}\nlast  line "), (3, "  as it\n was ")]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), joined=False)
    assert {r.doc_id: r.kept_text for r in out.collect()} == {1: passage, 2: "Title\n\nlast  line ", 3: "  as it\n was "}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
