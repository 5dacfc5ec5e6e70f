"""Spread documents over shards of nearly equal size, keeping equal texts together.

Longest processing time first: groups go by falling size to the shard with the
least load so far. To keep the list that is scheduled small at any corpus size,
groups below a fixed fraction of the corpus are first hashed into bundles, and
a bundle is scheduled like one group.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.session import materialize

#: Bundles of small groups; at most as many groups again are large enough to stand alone.
BUNDLES = 16_384
#: Bytes that a record costs besides its text.
RECORD_BYTES = 8
_ROWS_PER_BLOCK = 50_000


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (unit, size): largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        placed[unit] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def assign_shards(documents: DataFrame, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """Shard and slot of each document, with shard sizes as equal as its groups allow.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard
    (0 to shards - 1) and slot (0, 1, ... within the shard, by no set order).
    Equal texts form a group and share a shard; a null text counts as an empty
    one. Repeated rows and rows without a doc_id each get a slot of their own.
    A group larger than an equal share fills a shard alone.
    """
    spark, text = documents.sparkSession, F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    rows = materialize(rows, "shard-sizes")
    number, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()

    groups = rows.groupBy("group").agg(F.sum("size").alias("group_size"))
    alone = F.col("group_size") * bundles >= total
    # A unit is a large group (odd number) or a bundle of small ones (even number).
    large = groups.where(alone).select("group", (F.row_number().over(Window.orderBy("group")) * 2 - 1).cast("long").alias("large"))
    large = materialize(large, "large-groups")
    unit = F.coalesce("large", F.pmod("group", F.lit(bundles)) * 2).alias("unit")
    dealt = rows.join(F.broadcast(large), "group", "left").select(*rows.columns, unit)
    sizes = [(r.unit, r.load) for r in dealt.groupBy("unit").agg(F.sum("size").alias("load")).collect()]
    plan = spark.createDataFrame(list(schedule(sizes, shards).items()), "unit long, shard int")

    blocks = number // _ROWS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("doc_id", "group"), F.lit(blocks)).alias("block")
    placed = materialize(dealt.join(F.broadcast(plan), "unit").select("*", block), "placed")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    offsets = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1
    numbered = placed.withColumn("place", place).join(offsets, ["shard", "block"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
