"""Byte-level BPE encoding and decoding of a corpus through tables of words and pieces.

Encoding: each text is cut into the tokenizer's words. Their counts over the
corpus give a table of distinct words, and its most frequent ones, which make
up nearly all of any text, are encoded once in Spark. The table has a fixed
size limit, so it is sent to every task, where ids join back to the words by
position. The rest, words too rare for the table, are encoded where they
stand, once per chunk of texts.

Decoding joins ids with the vocabulary's pieces and reads the bytes as UTF-8.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groundtime.llm.columns import carried
from groundtime.llm.words import mix, text_chunks
from groundtime.session import materialize

#: Words in the table, and the longest word it takes, in code points.
TABLE_WORDS = 262_144
TABLE_WORD_LENGTH = 48
_CHUNK_BYTES = 500_000
_WORDS_AT_ONCE = 200_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: English endings that are words of their own after an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_BASE = 0x9E3779B97F4A7C15
_APOSTROPHE = 0x27


@cache
def _classes() -> np.ndarray:
    """Space, letter, number or other, for each code point."""
    table = np.full(0x110000, _OTHER, np.uint8)
    points = np.arange(0x110000, dtype="<u4")
    every = points[(points < 0xD800) | (points >= 0xE000)].tobytes().decode("utf-32-le")
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            table[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return table


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_starts(points: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the tokenizer's words start in code points of texts that start at `begins`.

    A word is a run of letters, of numbers or of other signs, with one space
    before it if there is one; an apostrophe and an English ending; or a run of
    white space, less its last sign if a word follows.
    """
    if not len(points):
        return np.zeros(0, int)
    kind = _classes()[points]
    fresh = np.zeros(len(points), bool)
    fresh[begins[begins < len(points)]] = True
    change = fresh.copy()
    change[1:] |= kind[1:] != kind[:-1]
    start = change.copy()
    # The last white-space sign before a word: a space joins the word, others stand alone.
    last = np.flatnonzero(change & (kind != _SPACE) & ~fresh) - 1
    last = last[(last >= 0) & (kind[last] == _SPACE)]
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    # A lone apostrophe that starts a word takes an ending from the letters after it.
    lone = np.flatnonzero(start & (points == _APOSTROPHE))
    lone = lone[lone + 1 < len(points)]
    lone = lone[(kind[lone + 1] == _LETTER) & ~fresh[lone + 1]]
    for ending in _ENDINGS:
        size = len(ending)
        fits = lone[lone + size < len(points)]
        for k, letter in enumerate(ending, 1):
            fits = fits[(points[fits + k] == ord(letter)) & ~fresh[fits + k]]
        start[fits + 1] = False
        after = fits + size + 1
        after = after[after < len(points)]
        start[after] = True
    return np.flatnonzero(start)


class _Cut:
    """A chunk of texts as code points and words, with a hash for each word."""

    def __init__(self, texts: pa.Array, special: list[str]):
        self.special: dict[int, int] = {}
        parts, begins, self.text_starts, at = [], [], [], 0
        for text in texts.to_pylist():
            self.text_starts.append(at)
            pieces = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if any(s in text for s in special) else [text]
            for piece in pieces:
                begins.append(at)
                if piece in special:
                    self.special[at] = special.index(piece)
                at += len(piece)
                parts.append(piece)
        joined = "".join(parts)
        self.points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        starts = word_starts(self.points, np.unique(np.array(begins, int)))
        if self.special:
            keep = np.ones(len(starts), bool)
            for at, number in self.special.items():
                keep &= (starts <= at) | (starts >= at + len(special[number]))
            starts = starts[keep]
        self.text, self.starts, self.ends = joined, starts, np.append(starts[1:], len(self.points))[: len(starts)]
        self.first = np.searchsorted(starts, [*self.text_starts, len(self.points)])

    def hashes(self) -> np.ndarray:
        up, down = _powers(1 << max(19, int(len(self.points)).bit_length()))
        sums = np.zeros(len(self.points) + 1, np.uint64)
        np.cumsum((self.points + np.uint64(0x51ED27)) * np.uint64(0xD1342543DE82EF95) * up[: len(self.points)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def words(self, at: np.ndarray) -> list[str]:
        return [self.text[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist(), strict=True)]


def _tokenizer(model: str) -> Tokenizer:
    """The tokenizer, on the one thread that a Spark task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model)


def _counts(special: list[str]):
    """Distinct words of each batch of texts with their counts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, int] = {}
            for _, part in text_chunks(batch.column(0), _CHUNK_BYTES):
                if len(seen) > _WORDS_AT_ONCE:
                    yield _count_batch(seen)
                    seen = {}
                cut = _Cut(part, special)
                _, at, number = np.unique(cut.hashes(), return_index=True, return_counts=True)
                short = cut.ends[at] - cut.starts[at] <= TABLE_WORD_LENGTH
                for word, n in zip(cut.words(at[short]), number[short].tolist(), strict=True):
                    seen[word] = seen.get(word, 0) + n
            yield _count_batch(seen)

    return counts


def _count_batch(seen: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def _encode_words(model: str):
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            ids = [e.ids for e in tokenizer.encode_batch(batch.column(0).to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    return encode_words


def word_table(documents: DataFrame, model: str, size: int = TABLE_WORDS) -> DataFrame:
    """The corpus's most frequent words, at most `size`, each encoded once: word, ids.

    Words are taken by steps of their logarithmic frequency, so choosing them
    needs a short histogram and no sort.
    """
    counts = documents.select(F.coalesce("text", F.lit(""))).mapInArrow(_counts(_special(model)), "word string, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts.select("word", F.floor(16 * F.log2("n")).alias("level")), "word-counts")
    lowest, taken = None, 0
    for level, words in sorted(map(tuple, counts.groupBy("level").count().collect()), reverse=True):
        taken += words
        if taken > size:
            break
        lowest = level
    table = counts.where(F.col("level") >= F.lit(lowest))
    return table.select("word").mapInArrow(_encode_words(model), "word string, ids array<int>")


def _special(model: str) -> list[str]:
    return [t["content"] for t in json.loads(model)["added_tokens"]]


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i] + sizes[i] - 1 of each i, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _encode_texts(model: str, table):
    """Look the words of each text up by hash; encode what the table lacks."""

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special, tokenizer = _special(model), _tokenizer(model)
        keys, starts, sizes, flat = table.value
        for batch in batches:
            for row, part in text_chunks(batch.column(batch.schema.get_field_index("text")), _CHUNK_BYTES):
                cut = _Cut(part, special)
                hashes = cut.hashes()
                at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                known[np.searchsorted(cut.starts, list(cut.special))] = False
                rare = np.flatnonzero(~known)
                _, example, same = np.unique(hashes[rare], return_index=True, return_inverse=True)
                ids = [e.ids for e in tokenizer.encode_batch(cut.words(rare[example]), add_special_tokens=False)]
                more = np.array([len(i) for i in ids], np.int64)
                at, size = starts[at] if len(keys) else at, sizes[at] if len(keys) else at
                at[rare], size[rare] = (len(flat) + np.cumsum(more) - more)[same], more[same]
                pool = np.concatenate([flat, np.array([i for word in ids for i in word], np.int32)])
                ends = np.concatenate([[0], np.cumsum(size)])[cut.first]
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pool[_ragged(at, size)], pa.int32()))
                rest = batch.slice(row, len(part))
                yield pa.RecordBatch.from_arrays([*rest.columns, values], [*rest.schema.names, "ids"])

    return encode_texts


def _shared_table(table: DataFrame):
    """Hash, place and length of each table word's ids, sorted by hash, and all ids."""
    rows = table.toArrow().combine_chunks()
    words = rows["word"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    ids = rows["ids"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    hashes = np.zeros(len(words), np.uint64)
    for row, part in text_chunks(words, _CHUNK_BYTES):
        values = _whole_word_hashes(part)
        hashes[row : row + len(part)] = values
    order = np.argsort(hashes)
    sizes = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    return table.sparkSession.sparkContext.broadcast((hashes[order], starts[order], sizes[order], ids.flatten().to_numpy()))


def _whole_word_hashes(words: pa.Array) -> np.ndarray:
    cut = _Cut(words, ["\0 never a word"])
    cut.starts = np.array(cut.text_starts)
    cut.ends = np.append(cut.starts[1:], len(cut.points))
    return cut.hashes()


def encode(documents: DataFrame, model: str, table_words: int = TABLE_WORDS, decoded: bool = False) -> DataFrame:
    """Add `ids array<int>`, the token ids of each whole text.

    `model` is the JSON text of a byte-level BPE tokenizer. The ids equal those
    of the tokenizers library with add_special_tokens=False; special tokens
    written out in a text get their own id. A null or empty text has no ids. An
    `ids` column of the input is replaced; all others stay. With `decoded`, the
    same pass also adds what `decode` does, which saves a second Python worker
    for each task.
    """
    added = ["ids", "decoded_text"] if decoded else ["ids"]
    rows, names = carried(documents, ["text"], added)
    convert = _encode_texts(model, _shared_table(word_table(rows, model, table_words)))
    if decoded:
        encode_texts, decode_ids = convert, _decode_ids(model)
        convert = lambda batches: decode_ids(encode_texts(batches))
    schema = rows.selectExpr("*", *["array(0) as ids", "'' as decoded_text"][: len(added)]).schema
    return rows.mapInArrow(convert, schema).toDF(*names, *added)


@cache
def _piece_bytes(model: str) -> pa.Array:
    """The bytes of each id, from the vocabulary's printable stand-ins."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}
    content = json.loads(model)
    pieces = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    out = [b""] * (max(pieces.values()) + 1)
    for piece, number in pieces.items():
        out[number] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return pa.array(out, pa.large_binary())


def _decode_ids(model: str):
    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_bytes(model)
        for batch in batches:
            column = batch.schema.get_field_index("ids")
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = part.column(column)
                joined = pieces.take(ids.flatten())
                ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
                data = memoryview(joined.buffers()[2] or b"")
                cuts = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])]
                texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded_text"])

    return decode_ids


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add `decoded_text`, the text of the `ids` column, special tokens included.

    Null or empty ids give an empty text; bytes that are no UTF-8 become the
    replacement character. A `decoded_text` column of the input is replaced.
    """
    rows, names = carried(encoded, ["ids"], ["decoded_text"])
    schema = rows.selectExpr("*", "'' as decoded_text").schema
    return rows.mapInArrow(_decode_ids(model), schema).toDF(*names, "decoded_text")
