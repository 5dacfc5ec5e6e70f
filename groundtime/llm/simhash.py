"""SimHash fingerprints of documents, and the search for close ones.

Every pair of neighbouring words is hashed to 128 signed bits and votes with
its number of occurrences; the signs of the sums are the fingerprint. The share
of equal bits estimates the cosine between two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.llm.columns import carried
from groundtime.llm.words import mix, split_words

BITS = 128
_CHUNK_BYTES = 500_000


def _votes(terms: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Packed signs of the bit votes of each non-empty range of terms."""
    both = np.stack([terms, mix(terms ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    bits = np.unpackbits(both.view(np.uint8), axis=1)
    counts = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    totals = np.diff(np.append(first, len(terms)))
    return np.packbits(counts * 2 > totals[:, None], axis=1)


def _fingerprint(column: str):
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, BITS // 8), np.uint8)
            for words in split_words(batch.column(batch.schema.get_field_index(column)), True, _CHUNK_BYTES):
                hashes = words.hashes()
                single = np.flatnonzero(words.counts == 1)
                at, pairs = words.windows(2, hashes)
                text = np.concatenate([words.text_of_word[at], single])
                terms = np.concatenate([pairs, hashes[words.first[single]]])
                order = np.argsort(text, kind="stable")
                text, terms = text[order], terms[order]
                if len(text):
                    first = np.flatnonzero(np.diff(text, prepend=-1))
                    out[words.rows + text[first]] = _votes(terms, first)
            prints = pa.array([row.tobytes().hex() for row in out], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, "fingerprint"])

    return fingerprint


def with_fingerprint(documents: DataFrame, column: str = "text") -> DataFrame:
    """Add `fingerprint`, 32 hexadecimal digits, for the whole text in `column`.

    Letter case and punctuation do not count. A text of one word is that word;
    a null text or one without words has the fingerprint of all zeros. A
    `fingerprint` column of the input is replaced.
    """
    rows, names = carried(documents, [column], ["fingerprint"])
    schema = rows.selectExpr("*", "'' as fingerprint").schema
    return rows.mapInArrow(_fingerprint(column), schema).toDF(*names, "fingerprint")


def _half(fingerprint: Column, half: int) -> Column:
    """One half of a fingerprint as a number."""
    return F.conv(F.substring(fingerprint, 1 + 16 * half, 16), 16, -10).cast("long")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(_half(a, 0).bitwiseXOR(_half(b, 0))) + F.bit_count(_half(a, 1).bitwiseXOR(_half(b, 1)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two documents from their fingerprints, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))


def close_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints that differ in at most `radius` bits.

    The digits are cut into radius + 2 blocks. A close pair agrees in two whole
    blocks at least, so a table for each pair of blocks, keyed by their digits,
    finds it. Equal fingerprints count once; nulls are left out. Returns left,
    right (left < right) and distance. `radius` can be 0 to 30.
    """
    prints = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    digits, blocks = BITS // 4, radius + 2
    cuts = [digits * k // blocks for k in range(blocks + 1)]
    block = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    tables = F.array(*(F.concat_ws(":", F.lit(f"{a}-{b}"), block[a], block[b]) for a, b in combinations(range(blocks), 2)))
    keyed = prints.select("fingerprint", F.explode(tables).alias("key"))
    left, right = keyed.withColumnRenamed("fingerprint", "left"), keyed.withColumnRenamed("fingerprint", "right")
    pairs = left.join(right, "key").where("left < right").withColumn("distance", distance(F.col("left"), F.col("right")))
    return pairs.where(F.col("distance") <= radius).select("left", "right", "distance").distinct()
