"""Documents that hold passages of benchmark items, even with words replaced.

Spaced seeds: a mask lays six words over each stretch of text and ignores the
words between them, so a replaced word spoils only the masks that look at it.
The four masks find every run of 15 aligned words with up to three replaced.
Seeds of documents pass a Bloom filter of the benchmark's seeds, which has a
fixed size, and those left join the benchmark's seeds. Around each hit the two
texts are aligned and compared word by word. An item too short for a mask has
one seed, the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.words import Words, mix, split_words
from groundtime.session import materialize

#: Word positions that each mask looks at.
MASKS = ((0, 1, 2, 6, 7, 8), (0, 1, 2, 4, 7, 10), (0, 2, 3, 4, 6, 7), (0, 1, 3, 7, 9, 10))
#: Numbers of words of the items that must be quoted whole, since not every mask fits in.
SHORT_ITEMS = range(4, 11)
#: Equal words an overlap needs, or this share of a short item's words.
LEAST_WORDS = 13
LEAST_SHARE = 0.8
#: Equal words that one replaced word costs when the best stretch is chosen.
_PENALTY = 3
#: Words kept on each side of a hit to compare.
_REACH = 64
_FILTER_BITS = 24
_CHUNK_BYTES = 2_000_000
_SPAN = max(mask[-1] for mask in MASKS) + 1


def _seeds(hashes: np.ndarray, room: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Position and hash of each mask wherever it fits in; `room`: words left in the text."""
    for number, mask in enumerate(MASKS):
        length = max(0, len(hashes) - mask[-1])
        seed = np.full(length, number + 1, np.uint64)
        for offset in mask:
            seed = (seed ^ hashes[offset : offset + length]) * np.uint64(0x9FB21C651E98DF25)
            seed ^= seed >> np.uint64(29)
        at = np.flatnonzero(room[:length] > mask[-1])
        yield at, mix(seed[at])


def _whole_items(words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Position and hash of each text that is a short item."""
    for size in SHORT_ITEMS:
        at, seeds = words.windows(size, hashes)
        whole = words.counts[words.text_of_word[at]] == size
        yield at[whole], seeds[whole]


def _room(words) -> np.ndarray:
    return np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each seed."""
    return seeds >> np.uint64(64 - _FILTER_BITS), (seeds >> np.uint64(8)) & np.uint64((1 << _FILTER_BITS) - 1)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item with its word hashes, its seeds and their filter bits."""
    for batch in batches:
        for words in split_words(batch.column(1), True, _CHUNK_BYTES):
            hashes, room = words.hashes(), _room(words)
            found = [*_seeds(hashes, room), *_whole_items(words, hashes)]
            at, seeds = (np.concatenate(part) for part in zip(*found, strict=True))
            text = words.text_of_word[at]
            for item in np.unique(text):
                mine = text == item
                own = slice(words.first[item], words.first[item + 1])
                bits = np.concatenate(_bits(seeds[mine])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.rows + int(item), 1),
                        pa.array([hashes[own].tobytes()], pa.binary()),
                        pa.array([seeds[mine].view(np.int64)], pa.list_(pa.int64())),
                        pa.array([(at[mine] - own.start).astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([bits], pa.list_(pa.int64())),
                    ],
                    ["item_id", "item_words", "seeds", "places", "bits"],
                )


def _filter(items: DataFrame) -> np.ndarray:
    """Bloom filter of all seeds, put together in Spark as 64-bit words.

    At most 2 ** 18 words reach the driver, however long the benchmark is.
    """
    bits = items.select(F.explode("bits").alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value")).toArrow()
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["value"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _hits(filter_bits, sizes: list[int]):
    """Stretches of documents around seeds that pass the filter; `sizes`: lengths of the short items."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filter_bits.value
        for batch in batches:
            for words in split_words(batch.column(1), True, _CHUNK_BYTES):
                hashes, room = words.hashes(), _room(words)
                places, seeds = [], []
                for at, seed in chain(_seeds(hashes, room), (words.windows(size, hashes) for size in sizes)):
                    first, second = _bits(seed)
                    passed = np.flatnonzero(known[first])
                    passed = passed[known[second[passed]]]
                    places.append(at[passed])
                    seeds.append(seed[passed])
                at, seed = np.concatenate(places), np.concatenate(seeds)
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                if not len(at):
                    continue
                text = words.text_of_word[at]
                cuts = np.flatnonzero((np.diff(at, prepend=-1 - _REACH) > _REACH) | (np.diff(text, prepend=-1) != 0))
                columns: list[list] = [[], [], [], []]
                for a, b in zip(cuts, np.append(cuts[1:], len(at)), strict=True):
                    low, high = words.first[text[a]], words.first[text[a] + 1]
                    start, stop = max(low, at[a] - _REACH), min(high, at[b - 1] + _SPAN + _REACH)
                    columns[0].append(int(start - low))
                    columns[1].append(hashes[start:stop].tobytes())
                    columns[2].append(seed[a:b].view(np.int64))
                    columns[3].append((at[a:b] - start).astype(np.int32))
                kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(words.rows + text[cuts])),
                        *(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)),
                    ],
                    ["doc_id", "start", "words", "seeds", "places"],
                )

    return hits


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and number of equal words of the stretch that scores most.

    An equal word scores one, a differing one costs `_PENALTY`.
    """
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -_PENALTY))])
    low = np.minimum.accumulate(score)
    stop = int(np.argmax(score - low))
    start = int(np.flatnonzero(score[: stop + 1] == low[stop])[-1])
    return start, int(equal[start:stop].sum())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay each item over its document at each shift found, and keep real overlaps."""
    for batch in batches:
        rows, starts, sizes = [], [], []
        for row, pair in enumerate(batch.select(["words", "item_words", "shift"]).to_pylist()):
            text, item = np.frombuffer(pair["words"], np.uint64), np.frombuffer(pair["item_words"], np.uint64)
            low, high = max(0, pair["shift"]), min(len(text), pair["shift"] + len(item))
            start, size = best_stretch(text[low:high] == item[low - pair["shift"] : high - pair["shift"]])
            if size >= min(LEAST_WORDS, LEAST_SHARE * len(item)):
                rows.append(row)
                starts.append(low + start)
                sizes.append(size)
        part = batch.take(pa.array(rows, pa.int64()))
        place = pa.array(np.array(starts, np.int64) + part["start"].to_numpy(), pa.int64())
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["item_id"], place, pa.array(sizes, pa.int64())], ["doc_id", "item_id", "place", "size"])


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents (doc_id, text) with benchmark items (item_id, text).

    One row per document and item that share a stretch of at least 13 equal
    words, where a replaced word must be made up for by three equal ones:
    doc_id, item_id, first_word (its 0-based place in the document, at the
    longest stretch) and equal_words. Letter case and punctuation do not count.

    Of items with equal words the smallest item_id stands for all. Items of 4 to
    10 words match where they are quoted whole; shorter ones can't be told from
    ordinary text and match nothing. Those of 11 to 16 words need four fifths of
    their words. Null and empty texts match nothing. Rows that share a doc_id
    share their result; a null doc_id or item_id stays null in the result.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        _item_seeds, "item_id long, item_words binary, seeds array<long>, places array<int>, bits array<long>"
    )
    items = items.groupBy("item_words").agg(F.min("item_id").alias("item_id"), *(F.first(c).alias(c) for c in ("seeds", "places", "bits")))
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    known = spark.sparkContext.broadcast(_filter(items))
    sizes = items.select(F.expr("octet_length(item_words) div 8").alias("size")).where(F.col("size").isin(*SHORT_ITEMS)).distinct().collect()
    stretches = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _hits(known, [r.size for r in sizes]), "doc_id long, start long, words binary, seeds array<long>, places array<int>"
    )
    stretches = materialize(stretches.withColumn("stretch", F.monotonically_increasing_id()), "benchmark-hits")

    seeds = lambda table, key: table.select(key, F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        key, F.col("s.seeds").alias("seed"), F.col("s.places").alias(f"{key}_place")
    )
    shift = (F.col("stretch_place") - F.col("item_place")).alias("shift")
    found = seeds(stretches, "stretch").join(seeds(items, "item"), "seed").select("stretch", "item", shift).distinct()
    pairs = found.join(stretches.select("stretch", "doc_id", "start", "words"), "stretch").join(items.select("item", "item_id", "item_words"), "item")
    overlaps = pairs.select("doc_id", "item_id", "start", "words", "item_words", "shift").mapInArrow(
        _compare, "doc_id long, item_id long, place long, size long"
    )
    best = F.max(F.struct("size", (-F.col("place")).alias("before"))).alias("best")
    return overlaps.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.size").alias("equal_words")
    )
