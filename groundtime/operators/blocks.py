"""Row blocks: one event written over several sheet rows.

In the Astana feed an event's first row carries the registration and the
following rows carry one cause category each. Each row is assigned the index
of its block's first row with a chunked scan, then blocks are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.functions.text import clean_key, strip_ws
from groundtime.operators.feeds import ASTANA, FeedInputs
from groundtime.operators.scan import last_marker_at_or_before
from groundtime.sources.sheets import cell

# Cause categories: (output column, label rule, text). Exact labels first,
# then labels containing the text.
CATEGORY_RULES = [
    ("other_pct", "exact", "other"),
    ("parts_pct", "exact", "parts unavailability"),
    ("manufacturer_pct", "contains", "manufacturer disposition"),
    ("customer_pct", "contains", "customer operations"),
    ("troubleshooting_pct", "contains", "time for troubleshooting"),
]

_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def category_of(label: Column) -> Column:
    """Output column of a trimmed, lower-cased category label, else null."""
    expr = None
    for out, rule, text in CATEGORY_RULES:
        cond = label == text if rule == "exact" else label.contains(text)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return expr


def share_value(raw: Column) -> Column:
    """Contribution as a number; blank or unreadable counts as 0."""
    t = strip_ws(raw)
    return F.when(t.rlike(_NUMBER), t.cast("double")).otherwise(F.lit(0.0))


def block_breakdown(inputs: FeedInputs, only_passing: bool = False) -> DataFrame:
    """Per Astana block: its first row, registration, comments and five shares.

    A share is the block's mean contribution for that category, scaled to
    percent when 1 or less; a category absent from the block is null.
    Comments are joined in row order with no separator.
    """
    rows = inputs.sheet_rows("astana", ASTANA.event_sheet, only_passing=only_passing)
    reg = clean_key(cell("a/c"))
    marked = rows.select(
        "source_file",
        "sheet_idx",
        "row_idx",
        reg.alias("reg"),
        F.when(reg.isNotNull(), F.col("row_idx")).alias("start_marker"),
        category_of(F.lower(strip_ws(cell("category")))).alias("category"),
        share_value(cell("contrib (%)")).alias("share"),
        cell("comments").alias("comment"),
    )
    blocks = last_marker_at_or_before(
        marked, ["source_file", "sheet_idx"], "row_idx", "start_marker", "block_row_idx"
    ).where(F.col("block_row_idx").isNotNull())
    aggs = [F.avg(F.when(F.col("category") == out, F.col("share"))).alias(out) for out, _, _ in CATEGORY_RULES]
    comments = F.filter(
        F.array_sort(F.collect_list(F.when(F.col("comment").isNotNull(), F.struct("row_idx", "comment")))),
        lambda x: x.isNotNull(),
    )
    grouped = blocks.groupBy("source_file", "sheet_idx", "block_row_idx").agg(
        F.max(F.when(F.col("row_idx") == F.col("block_row_idx"), F.col("reg"))).alias("registration"),
        comments.alias("comment_list"),
        *aggs,
    )
    scaled = {
        out: F.when(F.col(out) <= 1, F.col(out) * 100).otherwise(F.col(out)) for out, _, _ in CATEGORY_RULES
    }
    joined = F.array_join(F.transform("comment_list", lambda x: x["comment"]), "")
    return grouped.withColumns(scaled).select(
        "source_file",
        F.col("block_row_idx").alias("row_idx"),
        "registration",
        F.when(F.size("comment_list") > 0, joined).alias("comments"),
        *[out for out, _, _ in CATEGORY_RULES],
    )
