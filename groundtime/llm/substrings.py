"""Removal of long passages that an earlier document already holds.

The corpus is read as a De Bruijn graph over words: every window of k words is
an edge between two runs of k - 1 words. An edge found in two documents is
repeated; runs of repeated edges without a branch are one repeated passage.

Edges that follow each other mostly share their smallest inner word group,
and travel as one packed piece to the bucket of that group, so the shuffle
holds one hash per edge and no text. Each bucket finds the first document of
every edge. What comes back are runs of repeated edges with the document that
had them first; a join brings them to their documents, where touching runs
compact into whole passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.columns import carried
from groundtime.llm.words import split_words, window_hashes

#: Words per edge; a passage shorter than this is never removed.
WINDOW = 13
#: Length of the inner word groups that decide an edge's bucket.
_ANCHOR = 4
_CHUNK_BYTES = 2_000_000
_EDGES_PER_BUCKET = 500_000
_BYTES_PER_WORD = 6

_PACKED = "bucket int, edges binary, doc binary, mark binary, start binary, size binary"
_RUNS = "run_doc long, run_mark long, run_start int, run_size int, first_doc long"


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash among the word groups inside it."""
    group = min(_ANCHOR, window)
    lowest, width, span = window_hashes(hashes, group), 1, window - group + 1
    while width < span:
        step = min(width, span - width)
        shifted = lowest.copy()
        np.minimum(lowest[: len(lowest) - step], lowest[step:], out=shifted[: max(0, len(lowest) - step)])
        lowest, width = shifted, width + step
    return lowest


def _runs(at: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where a new run starts: a gap in `at`, or a change in any of `same`."""
    if not len(at):
        return np.zeros(0, int)
    cut = np.diff(at) != 1
    for values in same:
        cut |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(cut) + 1])


def _after_first(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document that holds each window."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    lowest = np.minimum.reduceat(docs[order], heads)
    first = np.empty(len(docs), docs.dtype)
    first[order] = np.repeat(lowest, np.diff(np.append(heads, len(docs))))
    return first


def _pack(window: int, buckets: int):
    """Edges of each chunk of documents, packed by bucket.

    An edge that an earlier document of the same chunk holds is settled at
    once and travels as a finished run (no hashes, and the first document in
    place of them), so a passage common to many documents sends one copy of
    its edges per chunk.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            marks = batch.column(1).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(2), size=_CHUNK_BYTES):
                hashes = words.hashes()
                at, edges = words.windows(window, hashes)
                if not len(at):
                    continue
                row = words.rows + words.text_of_word[at]
                docs = ids[row]
                first = _after_first(edges, docs)
                known = first < docs
                bucket = (_anchors(hashes, window)[at] % np.uint64(buckets)).astype(np.int64)
                heads = _runs(at, row, known, np.where(known, first, bucket))
                sizes = np.diff(np.append(heads, len(at)))
                order = np.argsort(bucket[heads], kind="stable")
                heads, sizes = heads[order], sizes[order]
                for settled in (False, True):
                    chosen = known[heads] == settled
                    h, n = heads[chosen], sizes[chosen]
                    if not len(h):
                        continue
                    flat = np.repeat(h - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                    body = first[h] if settled else edges[flat]
                    ends = np.arange(1, len(h) + 1) if settled else np.cumsum(n)
                    start = at[h] - words.first[row[h] - words.rows]
                    cuts = np.flatnonzero(np.diff(bucket[h], prepend=-1))
                    columns: list[list] = [[], [], [], [], [], []]
                    for a, b in zip(cuts, np.append(cuts[1:], len(h)), strict=True):
                        low = ends[a - 1] if a else 0
                        values = (
                            int(bucket[h[a]]),
                            body[low : ends[b - 1]].tobytes(),
                            docs[h[a:b]].tobytes(),
                            marks[row[h[a:b]]].astype(np.uint32).tobytes(),
                            start[a:b].astype(np.int32).tobytes(),
                            (-n[a:b] if settled else n[a:b]).astype(np.int32).tobytes(),
                        )
                        for column, value in zip(columns, values, strict=True):
                            column.append(value)
                    yield _packed_batch(columns)

    return pack


def _packed_batch(columns: list[list]) -> pa.RecordBatch:
    names = ["bucket", "edges", "doc", "mark", "start", "size"]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _repeated_runs(table: pa.Table) -> pa.Table:
    """Runs of edges of one bucket that a smaller document also holds."""
    settled = np.array([np.frombuffer(size, np.int32, 1)[0] < 0 for size in table["size"].to_pylist()])
    done, open_ = table.filter(pa.array(settled)), table.filter(pa.array(~settled))
    columns = [
        _unpack(done["doc"], np.int64),
        _unpack(done["mark"], np.uint32).astype(np.int64),
        _unpack(done["start"], np.int32),
        -_unpack(done["size"], np.int32),
        _unpack(done["edges"], np.int64),
    ]
    if open_.num_rows:
        sizes = _unpack(open_["size"], np.int32)
        piece = np.repeat(np.arange(len(sizes)), sizes)
        docs = _unpack(open_["doc"], np.int64)
        owner = docs[piece]
        first = _after_first(_unpack(open_["edges"], np.uint64), owner)
        found = np.flatnonzero(first < owner)
        heads = _runs(found, piece[found], first[found])
        of = piece[found[heads]]
        inner = found[heads] - (np.cumsum(sizes) - sizes)[of]
        more = [
            docs[of],
            _unpack(open_["mark"], np.uint32).astype(np.int64)[of],
            (_unpack(open_["start"], np.int32)[of] + inner).astype(np.int32),
            np.diff(np.append(heads, len(found))).astype(np.int32),
            first[found[heads]],
        ]
        columns = [np.concatenate(pair) for pair in zip(columns, more, strict=True)]
    names = ["run_doc", "run_mark", "run_start", "run_size", "first_doc"]
    return pa.table(dict(zip(names, columns, strict=True)))


def repeated_runs(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of `window`-word edges that a document with a smaller doc_id also holds.

    Columns: run_doc, run_mark (the text's CRC-32, which tells apart rows that
    share a doc_id), run_start (0-based word), run_size (number of edges; the
    run covers run_size + window - 1 words) and first_doc (the smallest
    document that holds the edges). Runs of one passage may come in pieces.
    Rows without a doc_id neither lend nor lose passages.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc"), F.crc32(F.coalesce("text", F.lit(""))).alias("mark"), "text"
    ).where("doc is not null and text is not null")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // (_BYTES_PER_WORD * _EDGES_PER_BUCKET))
    packed = rows.mapInArrow(_pack(window, buckets), _PACKED)
    return packed.groupBy("bucket").applyInArrow(_repeated_runs, _RUNS)


def _cut(window: int, names: list[str], joined: bool):
    """Take the repeated words out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(batch.num_columns - 1)
            texts = batch.column(batch.schema.get_field_index("text"))
            kept, totals, removed = [], [], []
            for words in split_words(texts):
                part = runs.slice(words.rows, len(words.text_ends))
                lists = part.filter(part.is_valid())
                rows = np.repeat(np.flatnonzero(part.is_valid().to_numpy(zero_copy_only=False)), lists.value_lengths())
                flat = lists.flatten()
                start = flat.field("run_start").to_numpy() + words.first[rows]
                size = flat.field("run_size").to_numpy() + window - 1
                depth = np.zeros(len(words.starts) + 1, np.int32)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + size, -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept += _without(words, gone, joined)
                totals.append(words.counts)
                removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
            new = {
                "n_words": pa.array(np.concatenate(totals or [[]]), pa.int64()),
                "n_removed": pa.array(np.concatenate(removed or [[]]), pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            }
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *new.values()], [*names, *new])

    return cut


def _without(words, gone: np.ndarray, joined: bool) -> list[bytes]:
    """Each text without the marked words.

    `joined`: the other words with one space between them. Otherwise the text
    as it was, less the marked words and the white space after each.
    """
    edge = np.zeros(len(words.data) + 1, np.int8)
    data = words.data
    if joined:
        chosen, data = ~gone, data.copy()
        data[words.ends] = 0x20
        np.add.at(edge, words.starts[chosen], 1)
        np.add.at(edge, words.ends[chosen] + 1, -1)
        mask = np.cumsum(edge[:-1], dtype=np.int8) > 0
    else:
        stop = np.minimum(np.append(words.starts[1:], len(data)), words.text_ends[words.text_of_word])
        np.add.at(edge, words.starts[gone], 1)
        np.add.at(edge, stop[gone], -1)
        mask = np.cumsum(edge[:-1], dtype=np.int8) == 0
        mask[words.text_ends - 1] = True
    out = data[mask].tobytes()
    ends = np.concatenate([[0], np.cumsum(mask)[words.text_ends - 1]])
    return [out[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def remove_repeats(documents: DataFrame, window: int = WINDOW, joined: bool = True) -> DataFrame:
    """Documents without the passages that a smaller doc_id already holds.

    A word goes if it lies in a window of `window` words that also starts in a
    document with a smaller doc_id; all windows are judged on the input texts.
    Adds n_words, n_removed and kept_text: the kept words joined by one space,
    or, with joined=False, the text with its own white space. Columns of these
    names in the input are replaced. A null text has no words; rows that share
    a doc_id do not take passages from each other; a row without a doc_id stays
    whole. An empty table gives an empty result.
    """
    added = ["n_words", "n_removed", "kept_text"]
    rows, names = carried(documents, ["doc_id", "text"], added)
    runs = repeated_runs(rows, window).groupBy("run_doc", "run_mark")
    runs = runs.agg(F.collect_list(F.struct("run_start", "run_size")).alias("_runs"))
    same_text = F.crc32(F.coalesce("text", F.lit(""))) == F.col("run_mark")
    joined_rows = rows.join(runs, (F.col("doc_id") == F.col("run_doc")) & same_text, "left").select(*rows.columns, "_runs")
    schema = rows.selectExpr("*", "0L as n_words", "0L as n_removed", "'' as kept_text").schema
    return joined_rows.mapInArrow(_cut(window, rows.columns, joined), schema).toDF(*names, *added)
