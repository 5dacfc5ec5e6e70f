"""Earlier solved events that read like an unsolved one."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions.text import html_to_text, is_blank
from groundtime.session import materialize

SIMILARITY = 0.6
#: Descriptions in a block; two blocks are compared in one task.
BLOCK_ROWS = 32_768
#: Pairs (or words of pairs) compared at once, and columns that words are counted in, at least and at most.
_PAIRS, _FEWEST_COLUMNS, _MOST_COLUMNS = 1 << 21, 256, 4096

_BEST = "words array<long>, day date, past_id string, past_day date, similarity double"


class _Descriptions:
    """The word sets of a block, ordered by size, then by `place`."""

    def __init__(self, words: pa.ListArray, numbers: np.ndarray, place: np.ndarray):
        sizes = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.row = np.lexsort((place, sizes))
        self.numbers, self.starts, self.sizes = numbers, (np.cumsum(sizes) - sizes)[self.row], sizes[self.row]
        every, first = np.unique(self.sizes, return_index=True)
        self.of_size = dict(zip(every.tolist(), zip(first.tolist(), [*first[1:].tolist(), len(sizes)], strict=True), strict=True))

    def words(self, at: np.ndarray, size: int) -> np.ndarray:
        """Word numbers of some sets of one size, a row for each."""
        return self.numbers[self.starts[at][:, None] + np.arange(size)]

    def counted(self, low: int, high: int, size: int, columns: int) -> np.ndarray:
        """How many words of each set fall in each column."""
        cells = self.words(np.arange(low, high), size) % columns + np.arange(high - low)[:, None] * columns
        return np.bincount(cells.ravel(), minlength=(high - low) * columns).reshape(-1, columns).astype(np.float32)


def _shared_words(own: np.ndarray, past: np.ndarray) -> np.ndarray:
    """Number of words that the sets in each row of both have in common."""
    both = np.sort(np.concatenate([own, past], axis=1), axis=1)
    return (both[:, 1:] == both[:, :-1]).sum(1)


def _most_similar(threshold: float):
    """For each unsolved description of a block, the best earlier one of a block of solved ones.

    Sets of two sizes are compared at once by a matrix product over columns of
    words. Where rare words share a column it may count too many common words,
    never too few, so that what it finds is compared again word by word.
    """

    def best_of(asking: pa.StructArray, solved: pa.StructArray) -> pa.RecordBatch:
        own_words, past_words = asking.field("words"), solved.field("words")
        flat = np.concatenate([own_words.flatten().to_numpy(), past_words.flatten().to_numpy()])
        _, which, times = np.unique(flat, return_inverse=True, return_counts=True)
        rank = np.empty(len(times), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
        numbers, cut = rank[which], len(own_words.flatten())

        own_day, past_day = (part.field("day").cast(pa.int32()).to_numpy() for part in (asking, solved))
        # Of equally similar events the latest is best, then the one with the smallest id.
        ids = pc.rank(solved.field("id"), "ascending", null_placement="at_start", tiebreaker="first").to_numpy().astype(np.int64)
        place = np.empty(len(solved), np.int64)
        place[np.lexsort((-ids, past_day))] = np.arange(len(solved))
        own, past = _Descriptions(own_words, numbers[:cut], own_day), _Descriptions(past_words, numbers[cut:], place)
        own_day, past_day, place = own_day[own.row], past_day[past.row], place[past.row]
        best, best_row = np.zeros(len(own.row)), np.full(len(own.row), -1)

        for size, (first, last) in own.of_size.items():
            columns = min(len(times), max(_FEWEST_COLUMNS, min(8 * size, _MOST_COLUMNS)))
            step = max(1, _PAIRS // columns)
            for low in range(first, last, step):
                high = min(last, low + step)
                asked = own.counted(low, high, size, columns)
                for past_size, (begin, end) in past.of_size.items():
                    if min(size, past_size) < threshold * max(size, past_size) - 1e-9:
                        continue
                    least = ceil(threshold * (size + past_size) / (1 + threshold) - 1e-9)
                    end = begin + int(np.searchsorted(past_day[begin:end], own_day[high - 1]))
                    for start in range(begin, end, step):
                        stop = min(end, start + step)
                        known = past.counted(start, stop, past_size, columns).T
                        rows = max(1, _PAIRS // (stop - start))
                        for top in range(low, high, rows):
                            found = np.flatnonzero(asked[top - low : top - low + rows] @ known >= least - 0.5)
                            checked = max(1, _PAIRS // (size + past_size))
                            for part in range(0, len(found), checked):
                                a, b = np.divmod(found[part : part + checked], stop - start)
                                a, b = a + top, b + start
                                earlier = past_day[b] < own_day[a]
                                a, b = a[earlier], b[earlier]
                                shared = _shared_words(own.words(a, size), past.words(b, past_size))
                                similarity = shared / (size + past_size - shared)
                                order = np.lexsort((place[b], similarity, a))
                                order = order[np.append(a[order][1:] != a[order][:-1], True)[: len(order)]]
                                a, b, similarity = a[order], b[order], similarity[order]
                                better = (similarity > best[a]) | ((similarity == best[a]) & (place[b] > place[best_row[a]]))
                                better &= similarity >= threshold
                                best[a[better]], best_row[a[better]] = similarity[better], b[better]

        hit = np.flatnonzero(best_row >= 0)
        asking, solved = asking.take(pa.array(own.row[hit])), solved.take(pa.array(past.row[best_row[hit]]))
        columns = [asking.field("words"), asking.field("day"), solved.field("id"), solved.field("day"), pa.array(best[hit])]
        return pa.RecordBatch.from_arrays(columns, ["words", "day", "past_id", "past_day", "similarity"])

    def most_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield best_of(*(batch[name].slice(row, 1).flatten() for name in ("asking", "solved")))

    return most_similar


def _blocks(rows: DataFrame, name: str, block_rows: int) -> DataFrame:
    """Rows gathered in blocks of about `block_rows`, each in a partition of its own; at least four."""
    blocks = max(4, ceil(rows.count() / block_rows))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("words", "day"), F.lit(blocks)).cast("int")).repartitionById(blocks, "block")
    return dealt.groupBy("block").agg(F.collect_list(F.struct(*rows.columns)).alias(name)).select(name)


def similar_past_events(events: DataFrame, threshold: float = SIMILARITY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each unsolved event, the earlier solved one whose description shares the most words.

    Similarity is the share of common words among all words of both; order,
    case, repeats and punctuation don't count. Of equally similar events the
    latest counts, then the smallest id. Events of a day with the same words are
    compared once. All blocks of unsolved events meet all blocks of solved ones,
    and only the best event of each comparison is kept, so pairs take time but
    no room. Words are compared by their 64-bit hashes.
    """
    found = F.regexp_extract_all(html_to_text(F.col("event_description")), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    words = F.array_sort(F.array_distinct(F.transform(found, lambda word: F.xxhash64(F.lower(word)))))
    rows = events.select("id", F.col("start_date").alias("day"), words.alias("words"), is_blank(F.col("solution_description")).alias("open"))
    rows = materialize(rows.where("day is not null and size(words) > 0"), "described-events")
    unsolved, solved = rows.where("open").drop("open"), rows.where("not open")

    asking = _blocks(unsolved.select("words", "day").distinct(), "asking", block_rows)
    solved = _blocks(solved.groupBy("words", "day").agg(F.min("id").alias("id")), "solved", block_rows)
    pairs = asking.hint("shuffle_replicate_nl").crossJoin(solved)
    order = F.struct(-F.col("similarity"), F.datediff("day", "past_day"), "past_id")
    best = pairs.mapInArrow(_most_similar(threshold), _BEST).groupBy("words", "day")
    best = best.agg(F.min_by(F.struct("past_id", "similarity"), order).alias("best"))
    return unsolved.join(best, ["words", "day"]).select("id", "best.past_id", "best.similarity")
