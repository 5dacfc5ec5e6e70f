"""Toxicity of documents, learned from labelled ones with a string kernel.

A term is compared with others by the letter triples it holds in order, gaps
allowed: each occurrence weighs less the longer its span. Insults with letters
set apart or signs put between them so stay close to the plain word.

Training: words that occur in toxic documents far more often than chance, in
differing surroundings, are the positive examples; words of clean documents
are the negative ones. A support vector machine separates them in the space of
a Nystroem approximation, the kernel values to a set of landmark words. Since
the kernel is a sum over triples, the trained machine folds into one weight
per triple, and a text is scored in one pass over its letters. A document's
score comes from its most toxic term, calibrated on the training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.columns import carried, sampled
from groundtime.llm.words import Words, split_words
from groundtime.session import materialize

#: Labelled documents of each class that training reads at most.
TRAINING_DOCUMENTS = 4_000
#: Words of clean documents used as negative examples at most.
NEGATIVE_WORDS = 20_000
#: Insults learned at most, and landmarks taken at most from each kind of example.
POSITIVE_WORDS = 2_000
_LANDMARKS = 300
#: Share of the learned insults that may be ordinary words.
_FALSE_SHARE = 0.05
#: Times that ordinary words close to insults are looked for, and how many are taken.
_HARD_ROUNDS = 2
_HARD_WORDS = 1_000
#: Weight of one more letter in a triple's span, and the longest span.
_DECAY = 0.75
_SPAN = 5
_CHUNK_BYTES = 500_000
#: Examples that a training step takes at a time.
_BLOCK_ROWS = 1_000
_LETTERS = 32
#: A term's end counts as a letter; other signs only widen the gaps.
_END, _OTHER = 26, -1

_CODES = np.full(256, _OTHER, np.int32)
#: The second byte of a letter such as e-acute stands for it, as one of five kinds.
_CODES[0x80:0xC0] = 27 + np.arange(64) % 5
for _letter in range(26):
    _CODES[[ord("a") + _letter, ord("A") + _letter]] = _letter
#: Signs often written for a letter.
for _sign, _letter in zip("0134578$@!", "oieastbsai", strict=True):
    _CODES[ord(_sign)] = ord(_letter) - ord("a")


@dataclass
class ToxicityModel:
    """Weight of each letter triple, the bias of a term, and the calibration of a document."""

    triples: np.ndarray
    bias: float
    slope: float
    offset: float


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each term: a word, or a run of single letters taken as one."""
    single = (words.ends - words.starts) == 1
    joined = single & np.concatenate([[False], single[:-1]])
    joined[words.first[:-1][words.first[:-1] < len(joined)]] = False
    starts = ~joined
    return words.starts[starts], words.ends[np.append(starts[1:], True)[: len(starts)]]


def _triples(codes: np.ndarray, stop: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Position, triple number and weight of all triples of letters within the span.

    `stop`: end of the term that each position lies in, 0 outside of terms.
    """
    letters = np.flatnonzero((codes != _OTHER) & (stop > 0))
    for last in range(2, _SPAN):
        at = letters[letters + last < stop[letters]]
        at = at[codes[at + last] != _OTHER]
        ends = codes[at] * _LETTERS**2 + codes[at + last]
        for middle in range(1, last):
            inner = codes[at + middle]
            kept = inner != _OTHER
            yield at[kept], ends[kept] + inner[kept] * _LETTERS, _DECAY ** (last + 1)


def _layout(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes, the end of the term at each byte, and where terms start.

    The sign after a term belongs to it and marks its end.
    """
    starts, ends = _terms(words)
    change = np.zeros(len(words.data) + 2, np.int64)
    change[starts] += ends + 1
    np.subtract.at(change, ends + 1, ends + 1)
    codes = _CODES[words.data]
    codes[ends] = _END
    return codes, np.cumsum(change[:-2]), starts


def _vectors(terms: list[str]) -> np.ndarray:
    """Each term's normalised triple weights, one row per term."""
    out = np.zeros((len(terms), _LETTERS**3), np.float32)
    for words in split_words(pa.array(terms, pa.string())):
        codes, stop, _ = _layout(words)
        text = np.searchsorted(words.text_ends, np.arange(len(words.data)), "right") + words.rows
        squares = np.zeros(len(terms))
        for at, triple, weight in _triples(codes, stop):
            np.add.at(out, (text[at], triple), weight)
            squares += np.bincount(text[at], minlength=len(terms)) * weight**2
        rows = slice(words.rows, words.rows + len(words.text_ends))
        out[rows] /= np.sqrt(np.maximum(squares[rows], _DECAY**6))[:, None]
    return out


def _margins(words: Words, triples: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """Start and machine output of each term."""
    codes, stop, starts = _layout(words)
    value, square = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1)
    for at, triple, weight in _triples(codes, stop):
        value[at] += triples[triple] * weight
        square[at] += weight**2
    if not len(starts):
        return starts, np.zeros(0)
    norms = np.sqrt(np.maximum(np.add.reduceat(square, starts), _DECAY**6))
    return starts, np.add.reduceat(value, starts) / norms + bias


def _separate(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, cost: float = 30.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps.

    The last column of `rows` is 1, for the bias. Rows are taken in blocks, so
    that no step needs a copy of them all.
    """
    blocks = [slice(k, k + _BLOCK_ROWS) for k in range(0, len(rows), _BLOCK_ROWS)]
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    active = np.ones(len(rows), bool)
    for _ in range(50):
        square, target = ridge.copy(), np.zeros(rows.shape[1])
        for block in blocks:
            chosen = rows[block][active[block]]
            weighted = chosen * (cost * weights[block][active[block], None]).astype(rows.dtype)
            square += chosen.T @ weighted
            target += weighted.T @ labels[block][active[block]].astype(rows.dtype)
        beta = np.linalg.solve(square, target)
        inside = np.concatenate([labels[block] * (rows[block] @ beta) < 1 for block in blocks])
        if (inside == active).all():
            break
        active = inside
    return beta


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct words, each with a hash of the words around one of its places.

    The place with the smallest hash is taken. So a word counts once per
    document, however often it stands there, and copies of a document agree.
    """
    for batch in batches:
        for words in split_words(batch.column(0), True):
            hashes = words.hashes()
            long = np.flatnonzero((words.ends - words.starts >= 3) & (words.ends - words.starts <= 24))
            around = np.roll(hashes, 1) ^ (np.roll(hashes, -1) * np.uint64(3))
            order = np.lexsort((around[long], hashes[long], words.text_of_word[long]))
            long = long[order]
            owner = words.text_of_word[long]
            long = long[(np.diff(owner, prepend=-1) != 0) | (hashes[long] != hashes[np.roll(long, 1)])]
            text = words.data.tobytes()
            terms = [text[a:b] for a, b in zip(words.starts[long].tolist(), words.ends[long].tolist(), strict=True)]
            toxic = batch.column(1).take(pa.array(words.rows + words.text_of_word[long]))
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), toxic, pa.array(around[long].view(np.int64))], ["word", "toxic", "around"])


def _word_counts(training: DataFrame) -> DataFrame:
    """Each word with the number of documents, `n`, and of toxic ones, `t`, that hold it."""
    seen = training.select("text", "toxic").mapInArrow(_surroundings, "word string, toxic int, around long").distinct()
    return seen.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))


def _tied_words(words: DataFrame) -> tuple[list[str], float]:
    """Words that toxic documents hold more often than chance would have it, the surest first.

    Also returns the share of toxic documents up to which a word is ordinary.

    The more such words there are, the less evidence each needs: the cut lets a
    fixed share of them be ordinary words (the Benjamini-Hochberg rule).
    """
    all_n, all_t, kinds = words.agg(F.sum("n"), F.sum("t"), F.count(F.lit(1))).first()
    if not all_t or all_t == all_n:
        return [], 0.0
    base, share = all_t / all_n, F.col("t") / F.col("n")
    most = (1 + base) / 2
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    # Bound on the chance to see the word this often in toxic documents if it had no tie to them.
    evidence = F.col("n") * (share * F.log(share / base) + clean)
    tied = words.where((F.col("t") > 0) & (share > most)).select("word", evidence.alias("evidence"))
    steps = tied.groupBy(F.floor(4 * F.col("evidence")).alias("step")).agg(F.count(F.lit(1)).alias("words"))
    cut, found = None, 0
    for row in steps.orderBy(F.desc("step")).collect():
        found += row.words
        if np.exp(-row.step / 4) * kinds <= _FALSE_SHARE * found:
            cut = row.step / 4
    if cut is None:
        return [], most
    learned = tied.where(F.col("evidence") >= cut).orderBy(F.desc("evidence"), "word").limit(POSITIVE_WORDS)
    return [r.word for r in learned.collect()], most


def _word_margins(model: ToxicityModel):
    def word_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [_margins(words, model.triples, model.bias)[1] for words in split_words(batch.column(0), size=_CHUNK_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *margins]))], ["word", "margin"])

    return word_margins


def _disguised(word: str) -> list[str]:
    """The word as people write it to get past a filter."""
    half = len(word) // 2
    return [word, "-".join(word), f"{word[:half]}*{word[half:]}", word[:half] + word[half - 1 :], word + "!"]


def _fit(positive: list[str], negative: list[str], marks: list[str]) -> ToxicityModel:
    """The machine that tells the two lists apart, in the space that the landmarks span."""
    positive = [form for word in positive for form in _disguised(word)]
    landmarks = _vectors(marks)
    value, vector = np.linalg.eigh(landmarks @ landmarks.T)
    kept = value > 1e-4 * value[-1]
    root = (vector[:, kept] / np.sqrt(value[kept])).astype(np.float32)
    examples = [*positive, *negative]
    rows = np.ones((len(examples), root.shape[1] + 1), np.float32)
    for k in range(0, len(examples), 250):
        rows[k : k + 250, :-1] = _vectors(examples[k : k + 250]) @ landmarks.T @ root
    labels = np.where(np.arange(len(examples)) < len(positive), 1.0, -1.0)
    weights = np.where(labels > 0, 1000 / len(positive), 1000 / len(negative))
    beta = _separate(rows, labels, weights)
    triples = landmarks.T @ (root @ beta[:-1]).astype(np.float32)
    return ToxicityModel(triples.astype(float), float(beta[-1]), 1.0, 0.0)


def train(documents: DataFrame, labels: DataFrame, documents_per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on documents (doc_id, text) with labels (doc_id, toxic: 0 or 1).

    At most `documents_per_class` documents of each label are read, chosen by a
    hash of doc_id before any text is touched; rows without a text or a label
    are left out. With one label only, all scores are that label's share. Where no
    word tells toxic documents from clean ones, all score below one half.
    """
    rows = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    classes = [sampled(rows.where(F.col("toxic") == label), "doc_id", documents_per_class) for label in (0, 1)]
    parts = [rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_per_class) for rows in classes]
    chosen = materialize(parts[0].unionByName(parts[1]), "training-labels")
    training = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    training = materialize(training.select("text", "toxic").repartition(8), "training-documents")
    words = materialize(_word_counts(training), "training-words")
    positive, most = _tied_words(words)
    others = words.where(F.col("t") <= most * F.col("n")).select("word")
    negative = [r.word for r in others.orderBy(F.xxhash64("word"), "word").limit(NEGATIVE_WORDS).collect()]
    if not positive or not negative:
        share = training.agg(F.avg("toxic")).first()[0] or 0.0
        share = share if share == 1 else min(share, 0.4)
        return ToxicityModel(np.zeros(_LETTERS**3), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    most = _LANDMARKS
    model = _fit(positive, negative, [*positive[:most], *negative[:most]])
    hard: list[str] = []
    for _ in range(_HARD_ROUNDS):
        # The ordinary words that the machine takes for insults teach it the difference.
        closest = others.mapInArrow(_word_margins(model), "word string, margin double").where("margin > -0.5")
        hard = list(dict.fromkeys([*hard, *(r.word for r in closest.orderBy(F.desc("margin"), "word").limit(_HARD_WORDS).collect())]))
        model = _fit(positive, [*hard, *negative[: max(1000, 2 * len(hard))]], [*positive[:most], *hard[:most], *negative[:most]])
    tops = training.mapInArrow(_scored(model, True), training.selectExpr("*", "0D as toxicity").schema).select("toxic", "toxicity").toPandas()
    return _calibrated(model, tops["toxicity"].to_numpy(), tops["toxic"].to_numpy())


def _calibrated(model: ToxicityModel, tops: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Set the cut where the two classes mix least, and a slope that spreads the scores around it."""
    order = np.argsort(tops)
    tops, toxic = tops[order], toxic[order]
    rate = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    wrong = np.concatenate([[0], np.cumsum(toxic)]) / rate[0] + ((1 - toxic).sum() - np.concatenate([[0], np.cumsum(1 - toxic)])) / rate[1]
    best = np.flatnonzero(wrong == wrong.min())
    low, high = tops[max(0, best[0] - 1)], tops[min(len(tops) - 1, best[-1])]
    cut, spread = (low + high) / 2, max(tops.std(), 1e-3)
    return ToxicityModel(model.triples, model.bias, 4 / spread, -4 * cut / spread)


def _scored(model: ToxicityModel, raw: bool = False):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = model.bias - 1
        for batch in batches:
            top = np.full(batch.num_rows, lowest)
            for words in split_words(batch.column(batch.schema.get_field_index("text")), size=_CHUNK_BYTES):
                starts, margins = _margins(words, model.triples, model.bias)
                text = np.searchsorted(words.text_ends, starts, "right")
                np.maximum.at(top, words.rows + text, margins)
            if not raw:
                top = 1 / (1 + np.exp(-np.clip(model.slope * top + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(top, pa.float64())], [*batch.schema.names, "toxicity"])

    return scored


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, 0 to 1, for each whole text; 0.5 and more means toxic.

    Null and empty texts get the score of a text without any insult. A
    `toxicity` column of the input is replaced.
    """
    rows, names = carried(documents, ["text"], ["toxicity"])
    schema = rows.selectExpr("*", "0D as toxicity").schema
    return rows.mapInArrow(_scored(model), schema).toDF(*names, "toxicity")
