import random
import tracemalloc

import numpy as np

from groundtime.llm.toxicity import _separate, train, with_toxicity

INSULTS = ["idiot", "moron", "worthless", "scum"]


def sentence(rng, insults):
    """Made-up text of random syllables with the given number of mild insults."""
    syllables = ["the", "an", "re", "lo", "mi", "ta", "ser", "ing", "or", "ti", "wo", "sc"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(60)]
    for _ in range(insults):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


def test_held_out_accuracy_and_disguised_insults(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 2 * (i % 5 == 0)), int(i % 5 == 0)) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(frame.select("doc_id", "text"), frame.where("doc_id < 1000").select("doc_id", "toxic"))
    scored = with_toxicity(frame.where("doc_id >= 1000"), model).collect()
    right = sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    assert right >= 0.98 * len(scored)

    disguised = ["i d i o t", "id.iot", "m-o-r-o-n", "M0RON", "idiiot", "wor*thless", "SCUM!"]
    clean = ["the loan", "miser", "", None, "interest", "ta ta ta"]
    plain = sentence(rng, 0)
    texts = [f"{plain} {word} {plain}" for word in disguised] + clean
    out = with_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in out] == [True] * len(disguised) + [False] * len(clean)


def test_one_label_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b c", 0), (2, None, 1), (3, "d", None), (None, "e", 1)], "doc_id long, text string, toxic int")
    model = train(frame.drop("toxic"), frame.drop("text"))
    assert all(r.toxicity < 0.5 for r in with_toxicity(frame, model).collect())
    assert with_toxicity(frame.limit(0), train(frame.drop("toxic").limit(0), frame.drop("text").limit(0))).collect() == []


def test_nothing_to_learn_leaves_documents_clean(spark):
    rng = random.Random(4)
    frame = spark.createDataFrame([(i, sentence(rng, 0), i % 2) for i in range(200)], "doc_id long, text string, toxic int")
    model = train(frame.drop("toxic"), frame.drop("text"))
    assert all(r.toxicity < 0.5 for r in with_toxicity(frame, model).collect())


def test_many_rare_insults_are_learned(spark):
    rng = random.Random(6)
    made_up = lambda: "".join(rng.choice("abdegiklmnoprstu") for _ in range(8))
    insults, words = [made_up() for _ in range(250)], [made_up() for _ in range(300)]
    rows = [(i, " ".join([*rng.choices(words, k=30), *(rng.sample(insults, 2) if i % 2 else [])]), i % 2) for i in range(3600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    model = train(frame.drop("toxic"), frame.drop("text"))
    single = spark.createDataFrame([*((w, 1) for w in insults), *((w, 0) for w in words)], "text string, toxic int")
    out = with_toxicity(single, model).toPandas()
    found = out[out.toxicity >= 0.5].toxic
    assert found.sum() >= 0.8 * len(insults) and (found == 0).sum() <= 0.02 * len(words)


def test_training_steps_copy_no_more_than_a_block_of_the_examples():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(20_000, 201)).astype(np.float32)
    rows[:, -1] = 1
    labels = np.where(rows[:, 0] + rows[:, 1] > 0.5, 1.0, -1.0)
    tracemalloc.start()
    beta = _separate(rows, labels, np.ones(len(rows)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ((rows @ beta > 0) == (labels > 0)).mean() > 0.99
    assert peak < rows.nbytes / 2
