"""How well a language model predicts each document: context-tree weighting over bytes.

A text is read as its words, each closed by a blank, and one more blank at the end.
A byte is eight binary decisions, each predicted from up to DEPTH bytes before it.
For every length of that context there is an estimate from the counts of zeros and
ones (Krichevsky and Trofimov's), and context-tree weighting mixes them: the more a
longer context has helped on the training texts, the more it weighs.

1. All texts are cut into sequences of DEPTH + 1 bytes, and Spark counts the distinct
   ones.
2. The context trees are worked out in groups that share the last two bytes of
   context. Their upper two levels have at most 65,535 nodes and are joined last.
   This gives each distinct sequence the probability of its last byte.
3. A second pass over the texts sums up the bytes' scores. Frequent sequences are
   looked up in a shared table of bounded size, all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.llm.words import text_chunks
from groundtime.session import materialize

#: Bytes of context.
DEPTH = 5
#: Byte sequences that one task holds at a time.
_SEQUENCES = 200_000
#: Sequences and words in the shared tables, and the greatest length of such a word.
_SHARED_SEQUENCES, _SHARED_WORDS, _SHORT = 1 << 20, 1 << 17, 64
#: Bytes of text handled at once, and counts that a task gathers before it sums them up.
_CHUNK_BYTES, _GATHERED = 500_000, 4_000_000

_BLANK = 0x20
_INSIDE = np.ones(256, bool)
_INSIDE[[_BLANK, *range(0x09, 0x0E)]] = False

_COUNTS = "word string, sequence long, learned long"
_TREE = "sequence long, mixed array<float>, node long, zeros double, ones double, below double"
_RESULT = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double", "bits_per_byte": "double"}
_SUMS = "row long, doc_id long, learned boolean, tokens long, known long, base double, score double, bytes long, words array<string>, sequences array<long>"


def _read(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts and the byte sequences that end with each of their bytes.

    Returns all words, where each text's words begin, all sequences (the byte is
    the lowest of DEPTH + 1, the nearest before it the next; blanks stand for what
    lies before a text), and where each text's sequences begin.
    """
    joined = pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar("", pa.large_string()), pa.scalar("\n\n", pa.large_string()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    borders = offsets - offsets[0]
    inside = _INSIDE[data]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = change[::2], change[1::2]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))

    kept = inside.copy()
    kept[ends] = kept[borders[1:] - 1] = True
    data = np.where(inside, data, np.uint8(_BLANK))[kept].astype(np.uint64)
    begins = np.concatenate([[0], np.cumsum(kept)])[borders]
    place = np.arange(len(data)) - np.repeat(begins[:-1], np.diff(begins))
    sequences = data.copy()
    for back in range(1, DEPTH + 1):
        before = np.concatenate([np.full(min(back, len(data)), _BLANK, np.uint64), data[:-back]])
        before[place < back] = _BLANK
        sequences |= before << np.uint64(8 * back)
    return words, np.searchsorted(starts, borders), sequences, begins


def _summed(keys: list, times: list) -> tuple[pa.Array, pa.Array]:
    """Distinct keys with the sum of their counts."""
    table = pa.table({"key": pa.chunked_array(keys), "times": pa.chunked_array(times)}).group_by("key", use_threads=False).aggregate([("times", "sum")])
    return table["key"].combine_chunks(), table["times_sum"].combine_chunks()


def _count_batches(keys: dict[str, list], times: dict[str, list]) -> Iterator[pa.RecordBatch]:
    """Sum up the gathered counts, and empty the lists."""
    for name, kind in (("word", pa.string()), ("sequence", pa.int64())):
        if keys[name]:
            key, learned = _summed(keys[name], times[name])
            keys[name], times[name] = [], []
            columns = {"word": pa.nulls(len(key), pa.string()), "sequence": pa.nulls(len(key), pa.int64())} | {name: key.cast(kind)}
            yield pa.RecordBatch.from_pydict(columns | {"learned": learned})


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and byte sequence occurs in the training texts, summed up for some texts at a time."""
    for batch in batches:
        keys: dict[str, list] = {"word": [], "sequence": []}
        times: dict[str, list] = {"word": [], "sequence": []}
        for row, texts in text_chunks(batch["text"], _CHUNK_BYTES):
            if sum(map(len, keys["sequence"])) > _GATHERED:
                yield from _count_batches(keys, times)
            learned = batch["learned"].slice(row, len(texts)).to_numpy(zero_copy_only=False)
            words, first, sequences, begins = _read(texts)
            each = words.dictionary_encode()
            keys["word"].append(each.dictionary)
            times["word"].append(pa.array(np.bincount(each.indices.to_numpy(), np.repeat(learned, np.diff(first)), len(each.dictionary)).astype(np.int64)))
            mine = np.repeat(learned, np.diff(begins))
            for part, counts in ((sequences[mine], True), (sequences[~mine], False)):
                distinct, number = np.unique(part, return_counts=True)
                keys["sequence"].append(pa.array(distinct.view(np.int64)))
                times["sequence"].append(pa.array(number * counts))
        yield from _count_batches(keys, times)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series from 8 on."""
    shift = np.zeros_like(x)
    for step in range(8):
        shift += np.log(x + step)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _estimated(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a series with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


def _own_share(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against those of longer contexts."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


def _bits(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of each sequence's byte: what was decided before (with a leading 1), and the bit."""
    steps = np.arange(8, dtype=np.uint64)
    byte = (sequences & np.uint64(255))[:, None]
    return (np.uint64(1) << steps) | (byte >> (np.uint64(8) - steps)), (byte >> (np.uint64(7) - steps)) & np.uint64(1)


def _weighted_trees(table: pa.Table) -> pa.Table:
    """Mix the estimates of contexts of two bytes and more.

    Returns a row for each sequence, with the probability of its eight bits (NaN
    where two bytes of context never came before), and one for each node at
    depth two, summed up by its node at depth one.
    """
    sequences = table["sequence"].to_numpy().view(np.uint64)
    before, bit = _bits(sequences)
    ones_each = (bit * table["learned"].to_numpy().astype(np.uint64)[:, None]).ravel().astype(float)
    all_each = np.repeat(table["learned"].to_numpy(), 8).astype(float)
    bit, mixed, seen, found = bit.ravel() == 1, None, None, None
    for depth in range(DEPTH, 1, -1):
        context = (sequences >> np.uint64(8)) & np.uint64((1 << (8 * depth)) - 1)
        nodes, first, which = np.unique(((context << np.uint64(8))[:, None] | before).ravel(), return_index=True, return_inverse=True)
        every, ones = np.bincount(which, all_each), np.bincount(which, ones_each)
        own = _estimated(every - ones, ones)
        likely = (np.where(bit, ones[which], (every - ones)[which]) + 0.5) / (every[which] + 1)
        if mixed is None:
            weighted, mixed = own, likely
        else:
            below = np.bincount(which[found], weighted, len(nodes))
            share = _own_share(own, below)[which]
            mixed = np.where(seen, share * likely + (1 - share) * mixed, likely)
            weighted = np.logaddexp(own, below) - np.log(2)
        seen, found = every[which] > 0, first
    mixed = np.where(seen, mixed, np.nan).astype(np.float32)
    parents, which = np.unique(nodes & np.uint64(0xFFFF), return_inverse=True)
    sums = [np.bincount(which, values) for values in (every - ones, ones, weighted)]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(mixed) + 1, 8), pa.int32()), pa.array(mixed))
    rows = pa.table({"sequence": sequences.view(np.int64), "mixed": lists})
    return pa.concat_tables([rows, pa.table({"node": parents.view(np.int64), "zeros": sums[0], "ones": sums[1], "below": sums[2]})], promote_options="default").select(
        ["sequence", "mixed", "node", "zeros", "ones", "below"]
    )


def _upper_levels(nodes: list) -> tuple[np.ndarray, np.ndarray]:
    """For contexts of one byte and none: chance of a one (NaN if never seen) and weight of that estimate."""
    chance, share = np.full((2, 1 << 16), np.nan), np.ones((2, 1 << 16))
    where, zeros, ones, below = (np.array(column) for column in zip(*nodes, strict=True))
    for level in (1, 0):
        own = _estimated(zeros, ones)
        seen = zeros + ones > 0
        chance[level, where[seen]] = ((ones + 0.5) / (zeros + ones + 1))[seen]
        share[level, where] = _own_share(own, below)
        weighted = np.logaddexp(own, below) - np.log(2)
        where, which = np.unique(where & 255, return_inverse=True)
        zeros, ones, below = (np.bincount(which, values) for values in (zeros, ones, weighted))
    return chance, share


def _sequence_scores(chance: np.ndarray, share: np.ndarray):
    """Log10 probability of each sequence's byte, with the upper levels mixed in."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = batch["sequence"].to_numpy().view(np.uint64)
            before, bit = _bits(sequences)
            mixed = pc.list_flatten(batch["mixed"]).to_numpy().astype(float).reshape(-1, 8)
            for level, context in ((1, sequences & np.uint64(0xFF00)), (0, np.zeros_like(sequences))):
                node = (context[:, None] | before).astype(np.int64)
                likely = np.where(bit == 1, chance[level, node], 1 - chance[level, node])
                mixed = np.where(np.isnan(mixed), likely, share[level, node] * likely + (1 - share[level, node]) * mixed)
            # Without any training text a bit is an even chance.
            score = np.log10(np.where(np.isnan(mixed), 0.5, mixed)).sum(1)
            yield pa.RecordBatch.from_arrays([batch["sequence"], pa.array(score)], ["sequence", "score"])

    return scores


def _scored_sequences(counts: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each distinct sequence (columns sequence, learned)."""
    context = F.shiftrightunsigned("sequence", 8).bitwiseAND(F.lit(0xFFFF))
    groups = F.pmod(F.xxhash64(context), F.lit(max(1, ceil(counts.count() / _SEQUENCES))))
    trees = materialize(counts.groupBy(groups.alias("group")).applyInArrow(_weighted_trees, _TREE), "context-trees")
    # At most 255 nodes for each of 256 bytes.
    upper = trees.where("node is not null").groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).collect()
    scores = trees.where("sequence is not null").select("sequence", "mixed").mapInArrow(_sequence_scores(*_upper_levels(upper)), "sequence long, score double")
    return scores.join(counts, "sequence")


def _most_frequent(table: DataFrame, room: int) -> Column:
    """Condition that at most `room` rows of a table of counts meet, those with the highest ones."""
    size = F.floor(8 * F.log2(F.nullif("learned", F.lit(0)).cast("double"))).cast("int")
    least = 1 << 30
    for low, count in sorted(table.where("learned > 0").groupBy(size).count().collect(), reverse=True):
        if count > room:
            break
        room, least = room - count, low
    return F.coalesce(size >= least, F.lit(False))


def _text_scores(words: pa.Table, sequences: pa.Table):
    """Sum up each text's scores from shared tables; list the words and sequences that they lack."""
    spelled, base = words["word"].combine_chunks().cast(pa.large_string()), words["base"].to_numpy()
    order = np.argsort(sequences["sequence"].to_numpy())
    known, score = sequences["sequence"].to_numpy()[order], sequences["score"].to_numpy()[order]

    def lists(missing: np.ndarray, first: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(missing)])[first], pa.int32()), values)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch["text"], _CHUNK_BYTES):
                every, first, all_sequences, begins = _read(texts)
                at = pc.fill_null(pc.index_in(every, value_set=spelled), -1).to_numpy()
                found = np.concatenate([[0.0], np.cumsum(np.where(at >= 0, np.append(base, 0.0)[at], 0.0))])
                distinct, which = np.unique(all_sequences, return_inverse=True)
                place = np.minimum(np.searchsorted(known, distinct.view(np.int64)), max(0, len(known) - 1))
                hit = known[place] == distinct.view(np.int64) if len(known) else np.zeros(len(distinct), bool)
                value = np.where(hit, score[place], 0.0) if len(known) else np.zeros(len(distinct))
                columns = {
                    **{name: batch[name].slice(row, len(texts)) for name in ("row", "doc_id", "learned")},
                    "tokens": np.diff(first) + 1,
                    "known": np.diff(np.concatenate([[0], np.cumsum(at >= 0)])[first]),
                    "base": np.diff(found[first]),
                    "score": np.add.reduceat(value[which], begins[:-1]),
                    "bytes": np.diff(begins),
                    "words": lists(at < 0, first, every.filter(pa.array(at < 0)).cast(pa.string())),
                    "sequences": lists(~hit[which], begins, pa.array(distinct[which[~hit[which]]].view(np.int64))),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return scores


def language_model_scores(documents: DataFrame, learned: Column) -> DataFrame:
    """Log10 probability of each text under a model of the documents where `learned` holds.

    `documents` has doc_id and text; other columns are ignored. Words are split at
    ASCII white space, and the case of A to Z doesn't count. Returns one row for
    each document:

    - doc_id, learned; n_tokens: its words and its end; n_known: those that occur
      in the learned texts; train_tokens: words and ends of all learned texts
    - base_score: log10 probability under plain word frequencies, each raised by
      0.1, with room for one unknown word
    - score: log10 probability under the byte model
    - bits_per_byte: its code length for each byte, blanks and end included

    Null and empty texts consist of their end. A null in `learned` counts as true.
    Repeated rows each count and each give a row. An empty table gives an empty
    result; if nothing is learned, every bit is an even chance.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learned, F.lit(True)).alias("learned"), "text")
    counted = rows.select("learned", "text").mapInArrow(_counts, _COUNTS)
    counts = materialize(counted.groupBy("word", "sequence").agg(F.sum("learned").alias("learned")), "text-counts")
    ends, texts = rows.agg(F.count_if("learned"), F.count(F.lit(1))).first()
    if not texts:
        return rows.select("doc_id", "learned", *(F.lit(0).cast(kind).alias(name) for name, kind in _RESULT.items()))

    words = counts.where("word is not null").select("word", "learned")
    total, distinct = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    base = lambda count: F.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
    words = words.withColumn("base", base(F.col("learned")))
    sequences = materialize(_scored_sequences(counts.where("sequence is not null").select("sequence", "learned")), "sequence-scores")
    frequent = _most_frequent(words, _SHARED_WORDS) & (F.length("word") <= _SHORT)
    common = _most_frequent(sequences, _SHARED_SEQUENCES)
    score = _text_scores(words.where(frequent).select("word", "base").toArrow(), sequences.where(common).select("sequence", "score").toArrow())
    sums = materialize(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, _SUMS), "text-scores")

    none = F.lit(0.0)
    rare_words = sums.select("row", F.explode("words").alias("word")).join(words.where(~frequent), "word")
    rare_words = rare_words.select("row", (F.col("learned") > 0).cast("long").alias("more_known"), F.col("base").alias("more_base"), none.alias("more_score"))
    rare_sequences = sums.select("row", F.explode("sequences").alias("sequence")).join(sequences.where(~common), "sequence")
    rare_sequences = rare_sequences.select("row", F.lit(0).cast("long").alias("more_known"), none.alias("more_base"), F.col("score").alias("more_score"))
    more = rare_words.unionByName(rare_sequences).groupBy("row").agg(*(F.sum(name).alias(name) for name in ("more_known", "more_base", "more_score")))
    result = sums.drop("words", "sequences").join(more, "row", "left").na.fill(0, more.columns)
    score = F.col("score") + F.col("more_score")
    return result.select(
        "doc_id",
        "learned",
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.col("more_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") + base(F.lit(ends))).alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )
