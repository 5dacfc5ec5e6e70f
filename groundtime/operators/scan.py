"""Ordered scans that stay parallel inside very long partitions.

A forward fill over a whole sheet would put the sheet in one task. Rows are
instead cut into fixed-size chunks of the ordering column: each chunk is
scanned on its own, and a small per-chunk summary carries the last value
into the following chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 16


def last_marker_at_or_before(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    marker_col: str,
    out_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add `out_col`: the largest non-null `marker_col` at or before each row.

    `marker_col` must grow with `order_col` (for example the row index of a
    block's first row), so the last marker is also the largest one. Rows before
    the first marker get null.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_rows))
    chunked = df.withColumn("_chunk", chunk)
    running = Window.partitionBy(*partition_cols, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked.withColumn("_local", F.max(marker_col).over(running))
    summary = chunked.groupBy(*partition_cols, "_chunk").agg(F.max(marker_col).alias("_chunk_last"))
    before = Window.partitionBy(*partition_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*partition_cols, "_chunk", F.max("_chunk_last").over(before).alias("_carry"))
    return (
        local.join(carry, [*partition_cols, "_chunk"], "left")
        .withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_chunk", "_local", "_carry")
    )
