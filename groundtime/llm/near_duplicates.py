"""Near-duplicate documents: pairs whose word n-gram sets overlap enough.

1. Each document gets a MinHash signature and a 128-bit key of its n-gram set.
   Equal sets collapse to one representative, so copies cost one row.
2. Bands of the signature bucket the representatives. Signatures are compared a
   few values at a time, and a pair is dropped once the posterior probability
   that its similarity reaches the threshold falls below the tolerance.
3. What remains forms groups, in which pairs are verified on the exact sets.

In both steps a group's members are first compared with one of them, its lead.
Those near it hang together and aren't compared with each other; the others are
compared with all, block by block. So a large group of similar texts costs one
comparison and one edge for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.words import mix, split_words
from groundtime.operators.clusters import component_roots
from groundtime.session import materialize

NGRAM = 5
THRESHOLD = 0.8
#: A pair is dropped once its chance to reach the threshold is below this.
TOLERANCE = 1e-5
_BANDS, _ROWS = 24, 4
_SIGNATURE = _BANDS * _ROWS
#: Signature values read between two looks at the posterior.
_STEP = 16
#: Representatives per block.
_BLOCK = 256
_CHUNK_BYTES = 1_000_000

_SEEDS = np.random.default_rng(88_001).integers(1, 1 << 63, _SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PRINT = "doc_id long, high long, low long, grams int, signature binary, bands array<long>"


def _gram_sets(texts: pa.Array, ngram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk: its first row, the distinct n-gram hashes, and each text's range in them.

    A text with fewer words than n has one n-gram, all its words.
    """
    for words in split_words(texts, True, _CHUNK_BYTES):
        hashes = words.hashes()
        at, grams = words.windows(ngram, hashes)
        text = words.text_of_word[at]
        short = np.flatnonzero((words.counts > 0) & (words.counts < ngram))
        if len(short):
            whole = [mix(np.bitwise_xor.reduce(hashes[a:b] * _SEEDS[: b - a])[None])[0] for a, b in zip(words.first[short], words.first[short + 1], strict=True)]
            text, grams = np.concatenate([text, short]), np.concatenate([grams, np.array(whole, np.uint64)])
        order = np.lexsort((grams, text))
        text, grams = text[order], grams[order]
        new = np.concatenate([[True], (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])])[: len(text)]
        text, grams = text[new], grams[new]
        yield words.rows, grams, np.searchsorted(text, np.arange(len(words.counts) + 1))


def _sign(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty range."""
    out = np.empty((len(first), _SIGNATURE), np.uint32)
    for k, seed in enumerate(_SEEDS):
        out[:, k] = np.minimum.reduceat((grams * seed) >> np.uint64(32), first)
    return out


def _fingerprints(ngram: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams, ends in _gram_sets(batch.column(1), ngram):
                texts = np.flatnonzero(np.diff(ends))
                if not len(texts):
                    continue
                first = ends[texts]
                values = _sign(grams, first)
                bands = np.zeros((len(texts), _BANDS), np.uint64)
                for k in range(_ROWS):
                    bands = mix(bands + values[:, k::_ROWS].astype(np.uint64) + np.arange(1, _BANDS + 1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(texts + row)),
                        pa.array(np.add.reduceat(grams, first).view(np.int64)),
                        pa.array(np.bitwise_xor.reduceat(mix(grams), first).view(np.int64)),
                        pa.array(np.diff(ends)[texts], pa.int32()),
                        pa.array([v.tobytes() for v in values], pa.binary()),
                        pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "high", "low", "grams", "signature", "bands"],
                )

    return fingerprints


@cache
def _least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Equal values a pair needs among the first k to stay, for each k looked at.

    With a uniform prior, the chance that the similarity is at least t after m
    of k matches is that of at most m successes in k + 1 draws at rate t.
    """
    least = {}
    for seen in range(_STEP, _SIGNATURE + 1, _STEP):
        chance, matches = 0.0, -1
        while chance < tolerance:
            matches += 1
            chance += comb(seen + 1, matches) * threshold**matches * (1 - threshold) ** (seen + 1 - matches)
        least[seen] = matches
    return least


def _surviving(left: np.ndarray, right: np.ndarray, same: bool, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose signatures leave a chance to reach the threshold."""
    equal = np.zeros((len(left), len(right)), np.uint8)
    for k in range(_STEP):
        equal += left[:, k, None] == right[None, :, k]
    least = _least_matches(threshold, tolerance)
    stay = equal >= least[_STEP]
    a, b = np.nonzero(np.triu(stay, 1) if same else stay)
    matches = equal[a, b].astype(np.int32)
    for seen in range(_STEP, _SIGNATURE, _STEP):
        for part in range(0, len(a), 1 << 18):
            cut = slice(part, part + (1 << 18))
            matches[cut] += (left[a[cut], seen : seen + _STEP] == right[b[cut], seen : seen + _STEP]).sum(1, dtype=np.int32)
        stay = matches >= least[seen + _STEP]
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join what the pairs join, at most one less than the rows."""
    parent, edges = list(range(size)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            edges.append((x, y))
    return edges


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """Cut each group into blocks; every block also gets the group's lead, its smallest id, as a guest."""
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"), F.min("id").alias("lead"))
    placed = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("guest", F.lit(False))
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    guests = placed.where("id = lead and blocks > 1").withColumns({"block": F.explode(others), "guest": F.lit(True)})
    return placed.unionByName(guests)


def _remaining(found: DataFrame, sets: DataFrame, group: str) -> DataFrame:
    """Deal out the members that are far from their lead, to be compared with all other blocks of the group.

    Each block of such members (`asks`) meets each block of the group in a cell.
    Near members take part only where there are others to compare with, so the
    work grows with the group's size times the blocks of far members.
    """
    flagged = found.where("near is not null and blocks > 1").select(group, "id", "near", "block", "blocks")
    sizes = flagged.where("not near").groupBy(group).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("asking"))
    held = flagged.join(sizes, group).join(sets, "id")
    row, column = F.pmod(F.xxhash64("id", F.lit(1)), F.col("asking")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    asks = held.where("not near").withColumns({"asks": F.lit(True), "row": row, "column": F.explode(column)})
    rows = F.sequence(F.lit(0), F.col("asking") - 1)
    return asks.unionByName(held.withColumns({"asks": F.lit(False), "row": F.explode(rows), "column": F.col("block")}))


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, _SIGNATURE)


def _flags(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(bool)


def _found(table: pa.Table, group: str, near: np.ndarray, lead: np.ndarray, links: np.ndarray, edges: list[tuple[int, int]]) -> pa.Table:
    """A row for each member of a block, linked to the lead if near, and one for each further edge."""
    ids, mine = table["id"].to_numpy(), np.flatnonzero(~_flags(table, "guest"))
    x, y = np.array(edges, int).reshape(-1, 2).T
    none = [None] * len(x)
    return pa.table(
        {
            group: table[group].take(pa.array(np.concatenate([mine, x]))),
            "id": np.concatenate([ids[mine], ids[x]]),
            "near": pa.array([*near[mine].tolist(), *none], pa.bool_()),
            "block": pa.array([*table["block"].to_numpy()[mine].tolist(), *none], pa.int32()),
            "blocks": pa.array([*table["blocks"].to_numpy()[mine].tolist(), *none], pa.int32()),
            "other": pa.array([*np.where(near[mine], ids[lead], ids[mine]).tolist(), *ids[y].tolist()], pa.int64()),
            "links": np.concatenate([links[mine], np.zeros(len(x), np.int64)]),
        }
    )


def _one(near: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows, with all near ones taken for the first of them: they hang together already."""
    return np.where(near[rows], np.flatnonzero(near)[:1].sum(), rows)


def _linked(table: pa.Table, near: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join what is not joined yet."""
    return _forest(len(table), _one(near, a), _one(near, b))


def _exact(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets are at least so similar."""
    keep = np.zeros(len(a), bool)
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        small, large = sorted((sets[x], sets[y]), key=len)
        if len(small) >= threshold * len(large):
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            keep[k] = common >= threshold * (len(small) + len(large) - common)
    return keep


def _within_block(group: str, threshold: float, tolerance: float, exact: bool):
    """Compare a block's members with the lead, and those far from it with the whole block.

    Without `exact`, near means that the signatures leave a chance to reach the
    threshold. With it, near members differ from the lead by at most half of what
    is allowed, so any two of them reach the threshold and need no comparison.
    """

    def compare(table: pa.Table) -> pa.Table:
        values, guest = _signatures(table), _flags(table, "guest")
        lead = np.flatnonzero(table["id"].to_numpy() == table["lead"][0].as_py())[:1]
        near = np.zeros(len(table), bool)
        if exact:
            sets, copies = [np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()], table["copies"].to_numpy()
            near = _exact(sets, np.arange(len(table)), np.repeat(lead, len(table)), (1 + threshold) / 2 + 1e-12)
        else:
            near[_surviving(values, values[lead], False, threshold, tolerance)[0]] = True
        near[lead] = True
        far, mine = np.flatnonzero(~near & ~guest), np.flatnonzero(~guest)
        a, b = _surviving(values[far], values[mine], False, threshold, tolerance) if len(far) else (far, far)
        a, b = far[a], mine[b]
        # A pair of far members comes twice.
        once = (a < b) | near[b]
        a, b = a[once], b[once]
        links = np.zeros(len(table), np.int64)
        if exact:
            keep = _exact(sets, a, b, threshold)
            a, b = a[keep], b[keep]
            links = (np.bincount(a, copies[b], len(table)) + np.bincount(b, copies[a], len(table))).astype(np.int64)
        return _found(table, group, near, lead, links, _linked(table, near, a, b))

    return compare


def _between_blocks(threshold: float, tolerance: float, exact: bool):
    """Compare far members with another block of their group."""

    def compare(table: pa.Table) -> pa.Table:
        values, asks, near = _signatures(table), _flags(table, "asks"), _flags(table, "near")
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        a, b = _surviving(values[left], values[right], False, threshold, tolerance) if len(left) and len(right) else (left[:0], left[:0])
        a, b = left[a], right[b]
        new = block[a] != block[b]
        a, b = a[new], b[new]
        links = np.zeros(len(table), np.int64)
        if exact:
            keep = _exact([np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()], a, b, threshold)
            a, b, copies = a[keep], b[keep], table["copies"].to_numpy()
            # Far members ask for themselves; near ones are counted here.
            met = near[b]
            links = (np.bincount(a, copies[b], len(table)) + np.bincount(b[met], copies[a[met]], len(table))).astype(np.int64)
        edges = np.array(_linked(table, near, a, b), int).reshape(-1, 2)
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "id": np.concatenate([ids[edges[:, 0]], ids[linked]]),
                "other": np.concatenate([ids[edges[:, 1]], ids[linked]]),
                "links": np.concatenate([np.zeros(len(edges), np.int64), links[linked]]),
            }
        )

    return compare


def _compared(members: DataFrame, sets: DataFrame, group: str, threshold: float, tolerance: float, exact: bool) -> tuple[DataFrame, DataFrame]:
    """Compare the members of each group (columns group and id).

    `sets` has the signature of each id and, if `exact`, its copies and grams.

    Returns the members with `near`, and edges and numbers of links: rows of id,
    other (the same id where there is no edge) and links. Links between near
    members are not in these numbers.
    """
    schema = f"{group} long, id long, near boolean, block int, blocks int, other long, links long"
    within = _within_block(group, threshold, tolerance, exact)
    found = materialize(_blocks(members.join(sets, "id"), group).groupBy(group, "block").applyInArrow(within, schema), "compared-blocks")
    between = _between_blocks(threshold, tolerance, exact)
    more = _remaining(found, sets, group).groupBy(group, "row", "column").applyInArrow(between, "id long, other long, links long")
    return found.where("near is not null").select(group, "id", "near"), found.select("id", "other", "links").unionByName(more)


def _sets(ngram: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams, ends in _gram_sets(batch.column(batch.schema.get_field_index("text")), ngram):
                part = batch.slice(row, len(ends) - 1).drop_columns(["text"])
                values = pa.array([grams[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, "grams"])

    return sets


def near_duplicate_classes(
    documents: DataFrame, ngram: int = NGRAM, threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """One row per document: its class of near-duplicates and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of
    `ngram`-word runs is at least `threshold`; letter case and punctuation do
    not count. A class holds what links connect. Returns doc_id, class_id (the
    smallest doc_id of the class) and links (other documents linked to this
    one, copies included).

    A text of fewer than `ngram` words is one run; texts without words are
    linked to nothing. Rows without a doc_id are each alone, with a null
    class_id. Rows that repeat a doc_id count as separate documents. An empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = materialize(rows.where("doc_id is not null").mapInArrow(_fingerprints(ngram), _PRINT), "fingerprints")
    key = ["high", "low"]
    groups = materialize(prints.groupBy(*key).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "gram-sets")
    chosen = prints.join(groups.select(*key, "id"), key).where("doc_id = id").dropDuplicates(key)
    chosen = materialize(chosen.select("id", *key, "signature", "bands"), "representatives")

    bands = chosen.select("id", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("top")).where("low < top").select("band")
    _, found = _compared(bands.join(crowded, "band"), chosen.select("id", "signature"), "band", threshold, tolerance, exact=False)
    roots = component_roots(found.select(F.col("id").alias("node"), "other"))
    linked = materialize(
        roots.union(roots.select("root", "root").distinct()).toDF("id", "root").join(chosen.select("id", *key, "signature"), "id"),
        "candidate-groups",
    )

    texts = rows.join(linked.select("id", "root"), F.col("doc_id") == F.col("id"))
    schema = "id long, root long, grams binary"
    sets = texts.select("id", "root", "text").mapInArrow(_sets(ngram), schema)
    sets = sets.join(linked.join(groups.select(*key, "copies"), key).select("id", "copies", "signature"), "id")
    sets = materialize(sets.dropDuplicates(["id"]), "candidate-sets")
    checked, found = _compared(sets.select("root", "id"), sets.drop("root"), "root", threshold, tolerance, exact=True)
    found = materialize(found, "verified-links")

    classes = component_roots(found.select(F.col("id").alias("node"), "other"))
    near = checked.where("near").join(sets.select("id", "copies"), "id")
    near = near.join(near.groupBy("root").agg(F.sum("copies").alias("together")), "root")
    links = found.select("id", "links").unionByName(near.select("id", (F.col("together") - F.col("copies")).alias("links")))
    links = links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("near"))
    of_set = (
        groups.join(classes, F.col("id") == classes["node"], "left")
        .join(links, F.col("id") == links["node"], "left")
        .select(*key, F.coalesce("root", "id").alias("class_id"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    with_words = prints.select("doc_id", *key).join(of_set, key).select("doc_id", "class_id", "links")
    alone = rows.join(prints.select("doc_id").distinct(), "doc_id", "left_anti")
    return with_words.unionByName(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links")))
