import os
import random

import pytest
from tokenizers import Tokenizer

from groundtime.llm.bpe import decode, encode


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts():
    """Made-up texts that mix all kinds of signs the word rule tells apart."""
    rng = random.Random(4)
    parts = ["a", "Zé", "don", "'", "'s", "'ll", "'re", "'v", "''", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "7", "½", "!", "-", "漢字",
             "😀", "é", "<|endoftext|>", "<|", "ſ", "​", "\x00", "the", "ing"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    return [*texts, "", None, " ", "x" * 3000, "'", "a'", "it's'd 'tis 're", "word " * 5000]


def test_equals_the_library(spark, model):
    tokenizer = Tokenizer.from_str(model)
    texts = odd_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for out in (decode(encode(frame, model, 100), model), encode(frame, model, 100_000, decoded=True)):
        got = {r.doc_id: (list(r.ids), r.decoded_text) for r in out.collect()}
        for i, text in enumerate(texts):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert got[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False)), repr(text)


def test_clashing_columns_and_empty_table(spark, model):
    frame = spark.createDataFrame([("hello world", 1, "x", "y")], "text string, ids int, Decoded_Text string, `a.b` string")
    out = decode(encode(frame, model), model)
    assert out.columns == ["text", "a.b", "ids", "decoded_text"]
    assert out.first().decoded_text == "hello world"
    assert decode(encode(frame.limit(0), model), model).collect() == []


def test_ids_that_end_inside_a_sign(spark, model):
    ids = Tokenizer.from_str(model).encode("漢", add_special_tokens=False).ids
    frame = spark.createDataFrame([(ids[:1],), (None,)], "ids array<int>")
    assert [r.decoded_text for r in decode(frame, model).collect()] == [Tokenizer.from_str(model).decode(ids[:1]), ""]
