"""Words, word hashes and window hashes of whole texts, computed per Arrow batch.

A text is read as UTF-8 bytes. Plain words are split at ASCII white space and
kept as they are. Folded words are lower-cased and also split at ASCII
punctuation, so that case and punctuation do not matter. Hashes have 64 bits and are the same in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 2_000_000
_BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOW_BASE = 0xA24BAED4963EE407

_PLAIN = np.ones(256, bool)
_PLAIN[[0x20, *range(0x09, 0x0E)]] = False
_FOLDED = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least `size` of each."""
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(size, _BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts.

    `rows` is the first text's row in its batch; `data` holds the bytes of all
    texts, each followed by a line break; word i is data[starts[i]:ends[i]];
    text t has the words first[t] to first[t + 1].
    """

    rows: int
    data: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, worked out for a block of words at a time."""
        out = np.empty(len(self.starts), np.uint64)
        word = 0
        while word < len(out):
            low = self.starts[word]
            stop = max(word + 1, int(np.searchsorted(self.ends, low + _BLOCK_BYTES)))
            block = self.data[low : self.ends[stop - 1]]
            up, down = _power_tables(len(block))
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[block] * up[: len(block)], out=sums[1:])
            starts, ends = self.starts[word:stop] - low, self.ends[word:stop] - low
            out[word:stop] = (sums[ends] - sums[starts]) * down[starts]
            word = stop
        return mix(out)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words inside one text."""
        hashes = self.hashes() if hashes is None else hashes
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(hashes))
        at = np.flatnonzero(room >= size)
        return at, window_hashes(hashes, size)[at]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` values; runs past the end are cut short.

    Adds up powers of two of the run, so a run of 13 takes six passes.
    """
    out, done = np.zeros(len(hashes), np.uint64), 0
    power, width = hashes, 1
    while done < size and done < len(hashes):
        if size & width:
            out[: len(out) - done] += power[done:] * _window_factor(done)
            done += width
        longer = power.copy()
        longer[: max(0, len(power) - width)] += power[width:] * _window_factor(width)
        power, width = longer, width * 2
    return mix(out)


def _window_factor(words: int) -> np.uint64:
    return np.uint64(pow(_WINDOW_BASE, words, 1 << 64))


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a string column with about `size` bytes each; nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, folded: bool = False, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a string column, a bounded number of bytes at a time."""
    for row, part in text_chunks(texts, size):
        if folded:
            part = pc.utf8_lower(part)
        part = pc.binary_join_element_wise(part, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        text_ends = offsets[1:] - offsets[0]
        inside = (_FOLDED if folded else _PLAIN)[data]
        change = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = change[::2], change[1::2]
        first = np.concatenate([[0], np.searchsorted(starts, text_ends)])
        yield Words(row, data, text_ends, starts, ends, first)
