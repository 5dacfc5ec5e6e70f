"""Ranked lexical search: the best documents for each item of a query set, exactly.

A document scores, for each term of an item that it holds, the term's weight
(rarer terms weigh more) times an impact that grows with the term's occurrences
and shrinks with the document's length. All of it is integer arithmetic.

1. One pass counts the query terms in every document.
2. Each task takes its documents a segment at a time and lists those that hold a
   term. A list is ordered by similarity of its documents (the signs of random
   projections of their impacts) and cut into blocks. A block keeps the largest
   impact of each term in any of its documents, which bounds the score of all.
3. An item looks only at the lists of terms without which no document can reach
   its tenth best score so far, and skips the blocks whose bound stays below it.
   What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.llm.words import text_chunks
from groundtime.session import materialize

BEST = 10
#: Documents per block of a term's list.
_BLOCK = 32
#: Query terms searched for at once; an item with more is searched for alone.
_TERMS = 8_192
_SEGMENT_BYTES = 64_000_000
#: A term's impact is below this.
_IMPACT = 1_000_000

#: Bytes of terms: letters, digits and everything beyond ASCII.
_INSIDE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_COUNTED = "doc_id long, terms_in_all long, terms array<int>, counts array<int>"


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts one after another, and where each text's terms begin."""
    joined = pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    inside = _INSIDE[data]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = change[::2], change[1::2]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside]))
    return terms, np.searchsorted(starts, offsets - offsets[0])


def _counts(vocabulary: pa.Array):
    """Occurrences of the vocabulary's terms in each document."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch["text"]):
                terms, first = _terms(texts)
                known = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy()
                text = np.repeat(np.arange(len(texts)), np.diff(first))[known >= 0]
                found, times = np.unique(text * len(vocabulary) + known[known >= 0], return_counts=True)
                cuts = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(values, pa.int32())) for values in (found % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), pa.array(np.diff(first)), *lists], ["doc_id", "terms_in_all", "terms", "counts"])

    return counts


@dataclass
class _Query:
    """An item's terms (columns of a segment) and their weights, and the best documents so far."""

    terms: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    docs: np.ndarray

    def least(self, best: int) -> int:
        """The score that a document must reach."""
        return max(1, int(self.scores[-1])) if len(self.scores) == best else 1

    def needed(self, highest: np.ndarray, best: int) -> np.ndarray:
        """Terms of which a document must hold one to reach the least score."""
        most = highest[self.terms] * self.weights
        order = np.argsort(most)
        return self.terms[order[np.cumsum(most[order]) >= self.least(best)]]

    def add(self, docs: np.ndarray, scores: np.ndarray, best: int) -> None:
        docs, scores = np.concatenate([self.docs, docs[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort((docs, -scores))[:best]
        self.docs, self.scores = docs[order], scores[order]


def _search_segment(docs: np.ndarray, impacts: np.ndarray, queries: list[_Query], best: int) -> None:
    """Score the documents of a segment (rows of `impacts`) that may be among an item's best."""
    directions = np.random.default_rng(13).standard_normal((impacts.shape[1], 16))
    alike = np.argsort((impacts @ directions > 0) @ (1 << np.arange(16)), kind="stable")
    highest = impacts.max(0)
    lists: dict[int, list[int]] = {}
    for number, query in enumerate(queries):
        for term in query.needed(highest, best).tolist():
            lists.setdefault(term, []).append(number)
    chosen = np.zeros((len(queries), len(docs)), bool)
    for term, numbers in lists.items():
        rows = alike[impacts[alike, term] > 0]
        columns = np.unique(np.concatenate([queries[number].terms for number in numbers]))
        blocks = np.arange(0, len(rows), _BLOCK)
        summaries = np.maximum.reduceat(impacts[np.ix_(rows, columns)], blocks, axis=0)
        for number in numbers:
            query = queries[number]
            bounds = summaries[:, np.searchsorted(columns, query.terms)] @ query.weights
            chosen[number, rows[np.repeat(bounds >= query.least(best), _BLOCK)[: len(rows)]]] = True
    for query, marks in zip(queries, chosen, strict=True):
        rows = np.flatnonzero(marks)
        query.add(docs[rows], (impacts[np.ix_(rows, query.terms)] @ query.weights).astype(np.int64), best)


def _search(weights: list[tuple[np.ndarray, np.ndarray]], size: int, holders: int, occurrences: int, best: int):
    """Each task's best documents for each item."""
    exact = max(int(w.sum()) for _, w in weights) * _IMPACT < 1 << 53
    kind = np.float64 if exact else np.int64
    segment = max(1, _SEGMENT_BYTES // (8 * size))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        queries = [_Query(terms, w.astype(kind), none, none) for terms, w in weights]
        for batch in batches:
            for low in range(0, len(batch), segment):
                part = batch.slice(low, segment)
                length = part["terms_in_all"].to_numpy()
                rows = np.repeat(np.arange(len(part)), pc.list_value_length(part["terms"]).to_numpy())
                times = pc.list_flatten(part["counts"]).to_numpy().astype(np.int64)
                pressure = 10 + 90 * length * holders // occurrences
                impacts = np.zeros((len(part), size), kind)
                impacts[rows, pc.list_flatten(part["terms"]).to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * pressure[rows])
                _search_segment(part["doc_id"].to_numpy(), impacts, queries, best)
        numbers = np.repeat(np.arange(len(queries)), [len(query.docs) for query in queries])
        found = [pa.array(np.concatenate([getattr(query, name) for query in queries])) for name in ("docs", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *found], ["number", "doc_id", "score"])

    return search


def _batches(items: DataFrame) -> Iterator[list[tuple[object, pa.Array]]]:
    """The items with their distinct terms, as many at a time as hold _TERMS terms together."""
    batch, size = [], 0
    for item, text in items.select("item_id", "text").distinct().toLocalIterator():
        terms = pc.unique(_terms(pa.array([text or ""], pa.large_string()))[0])
        if batch and size + len(terms) > _TERMS:
            yield batch
            batch, size = [], 0
        if len(terms):
            batch, size = [*batch, (item, terms)], size + len(terms)
    if batch:
        yield batch


def _ranked(documents: DataFrame, batch: list[tuple[object, pa.Array]], item_kind: str, best: int) -> DataFrame:
    vocabulary = pc.unique(pa.concat_arrays([terms for _, terms in batch]))
    counted = materialize(documents.mapInArrow(_counts(vocabulary), _COUNTED), "term-counts")
    holders, occurrences = counted.agg(F.count_if(F.col("terms_in_all") > 0), F.sum("terms_in_all")).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([floor(1000 * log((2 * holders + 2) / (2 * held.get(term, 0) + 1))) for term in range(len(vocabulary))], np.int64)
    columns = [np.sort(pc.index_in(terms, value_set=vocabulary).to_numpy()) for _, terms in batch]
    search = _search([(terms, weight[terms]) for terms in columns], len(vocabulary), holders, max(1, occurrences or 0), best)
    found = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "number int, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = documents.sparkSession.createDataFrame([(number, item) for number, (item, _) in enumerate(batch)], f"number int, item_id {item_kind}")
    return top.join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` highest-scoring documents of each item, from all documents.

    `documents` has doc_id and text, `items` item_id and text; other columns are
    ignored. Terms are runs of letters, digits and non-ASCII characters; only the
    case of A to Z doesn't count. Returns item_id, rank (from 1), doc_id and score.
    Documents that share no term with an item, or only terms that weigh nothing,
    are not listed. Equal scores rank by doc_id.

    Null and empty texts have no terms. Documents without a doc_id count in the
    statistics and are never listed. A repeated document is listed as often as it
    occurs; a repeated item counts once. Without documents or items the result is
    empty. Any number of items is searched for, in batches of bounded size.
    """
    item_kind = items.schema["item_id"].dataType.simpleString()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranked = [_ranked(rows, batch, item_kind, best) for batch in _batches(items)]
    if not ranked:
        return documents.sparkSession.createDataFrame([], f"item_id {item_kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked)
