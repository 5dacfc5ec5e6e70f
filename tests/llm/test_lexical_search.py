"""Ranked search against a plain scorer of every document."""

import math
import random
import re
from collections import Counter

from groundtime.llm import lexical_search
from groundtime.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def scored(documents, items, best):
    counts = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in documents]
    holders = sum(bool(c) for _, c in counts)
    every = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = set()
    for item, text in set(items):
        found = []
        for doc, c in counts:
            length = 10 + 90 * c.total() * holders // max(1, every)
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))) & c.keys():
                weight = math.floor(1000 * math.log((2 * holders + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * length))
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:best], 1)}
    return out


def corpus(size):
    chance = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "çe", "x", "9") for b in ("on", "É", "st", "r2", "d", "m")]
    rank = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(chance.choices(words, rank, k=chance.randrange(1, 60))) for _ in range(size)]
    texts += texts[:30] + [texts[0] * 400, "", None, "...", "one-off, ONE off"]
    return list(enumerate(texts)) + [(5, texts[5]), (None, texts[7])]


def test_equals_scoring_every_document(spark, monkeypatch):
    documents = corpus(900)
    items = [(k, documents[k * 7][1]) for k in range(40)] + [(40, None), (41, "?!"), (42, "off"), (3, documents[21][1]), (44, "absent")]
    monkeypatch.setattr(lexical_search, "_TERMS", 60)
    monkeypatch.setattr(lexical_search, "_SEGMENT_BYTES", 20_000)
    table = spark.createDataFrame([(*row, 0) for row in documents], "doc_id long, text string, score int").repartition(3)
    found = rank_documents(table, spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, rank int"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == scored(documents, items, 10)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert rank_documents(none, items).collect() == []
    assert rank_documents(none, items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
