"""Language model scores against a plain context-tree weighting, and against word frequencies."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from groundtime.llm import language_model
from groundtime.llm.language_model import DEPTH, language_model_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return [*WORD.findall((text or "").translate(LOWER)), ""]


class PlainTrees:
    """One binary context tree for each state of a byte, with a dictionary of nodes."""

    def __init__(self, texts):
        self.counts = defaultdict(lambda: [0, 0])
        self.below = defaultdict(set)
        for text in texts:
            for before, context, bit in self.steps(text):
                for depth in range(DEPTH + 1):
                    node = before, context[DEPTH - depth :]
                    self.counts[node][bit] += 1
                    if depth < DEPTH:
                        self.below[node].add((before, context[DEPTH - depth - 1 :]))
        self.known = {}

    def steps(self, text):
        data = b" " * DEPTH + "".join(word + " " for word in words_of(text)).encode()
        for at in range(DEPTH, len(data)):
            before = 1
            for shift in range(7, -1, -1):
                bit = data[at] >> shift & 1
                yield before, data[at - DEPTH : at], bit
                before = 2 * before + bit

    def own(self, node):
        zeros, ones = self.counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def weighted(self, node):
        if node not in self.known:
            own = self.own(node)
            if self.below[node]:
                rest = sum(map(self.weighted, self.below[node]))
                high = max(own, rest)
                own = high + math.log((math.exp(own - high) + math.exp(rest - high)) / 2)
            self.known[node] = own
        return self.known[node]

    def score(self, text):
        out = 0.0
        for before, context, bit in self.steps(text):
            chance = None
            for depth in range(DEPTH, -1, -1):
                node = before, context[DEPTH - depth :]
                if node not in self.counts:
                    continue
                likely = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
                if chance is None:
                    chance = likely
                else:
                    lead = sum(map(self.weighted, self.below[node])) - self.own(node)
                    share = 1 / (1 + math.exp(min(700, lead)))
                    chance = share * likely + (1 - share) * chance
            out += math.log10(0.5 if chance is None else chance)
        return out


def prose(size, seed=1, parts=("on", "the", "re", "st", "É", "ing", "a", "ß")):
    chance = random.Random(seed)
    words = ["".join(chance.choices(parts, k=chance.randrange(1, 5))) for _ in range(400)]
    rank = [1 / (k + 1) for k in range(len(words))]
    return [" ".join(chance.choices(words, rank, k=chance.randrange(1, 50))).capitalize() for _ in range(size)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_context_trees(spark, monkeypatch, small):
    """`small`: many groups, and nearly all words and sequences beyond the shared tables."""
    if small:
        for name, value in (("_SEQUENCES", 100), ("_SHARED_WORDS", 5), ("_SHARED_SEQUENCES", 50)):
            monkeypatch.setattr(language_model, name, value)
    texts = [*prose(150), None, "", " \n", "never-seen ZQX\x00 \U0001f600", "word " * 3000, "x" * 5000]
    rows = [(k, text, "clash") for k, text in enumerate(texts)] + [(3, texts[3], None), (None, "no id", None), (4, "other text", None)]
    learn = lambda doc: doc is None or doc % 3 != 0
    table = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    found = language_model_scores(table, F.col("doc_id") % 3 != 0).collect()

    trained = [text for doc, text, _ in rows if learn(doc)]
    counts = Counter(word for text in trained for word in words_of(text))
    total, trees = counts.total(), PlainTrees(trained)
    expected = []
    for doc, text, _ in rows:
        words = words_of(text)
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        expected.append((doc, learn(doc), len(words), sum(word in counts for word in words), total, base, trees.score(text)))
    order = lambda row: (row[0] is None, row[0] or 0, row[2], row[5])
    assert len(found) == len(expected)
    for row, wanted in zip(sorted(found, key=order), sorted(expected, key=order), strict=True):
        assert tuple(row[:5]) == wanted[:5]
        assert row[5:7] == pytest.approx(wanted[5:], rel=1e-5, abs=1e-5)


def test_predicts_unseen_texts_better_than_word_frequencies(spark):
    """Half of the texts are in a language of their own, which the letters before a word tell."""
    texts = prose(2000, 2) + prose(2000, 3, ("uk", "ilm", "vo", "öd", "p", "zan"))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = language_model_scores(table, F.col("doc_id") % 10 != 0).where("not learned")
    score, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_nothing_to_learn(spark):
    table = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert language_model_scores(table.where("false"), F.lit(True)).collect() == []
    row = language_model_scores(table, F.lit(False)).first()
    assert row.bits_per_byte == pytest.approx(8) and row.base_score == 0 and row.train_tokens == 0
