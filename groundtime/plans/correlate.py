"""Monthly correlation: match tables of each feed, saved per feed and month.

The match tables pair downtime rows with interruptions (by day, tail and
chapter, or by work order) and with pilot reports. They are written
partitioned by feed and reference month with dynamic partition overwrite, so
rewriting a month replaces exactly that month's partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundtime.functions.dates import month_from_path
from groundtime.operators.linkage import Linkage

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("other_ref", T.StringType()),
        T.StructField("match_rule", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("reference_month", T.DateType()),
    ]
)
MATCH_COLUMNS = ["feed", "reference_month", "kind", "source_file", "row_idx", "other_ref", "match_rule"]


def correlate(link: Linkage) -> DataFrame:
    """Match rows of every feed, for the months of the linkage's files."""
    interruption_pairs = (
        link.match_interruptions().unionByName(link.match_by_work_order()).unionByName(link.match_either_key())
    )
    inter = interruption_pairs.select(
        "feed", F.lit("interruption").alias("kind"), "source_file", "row_idx",
        F.col("problem_id").cast("string").alias("other_ref"), "match_rule",
    )
    pilots = link.match_pilot_reports().select(
        "feed", F.lit("pilot_report").alias("kind"), "source_file", "row_idx",
        F.concat_ws("|", "source_file", F.col("pilot_sheet_idx").cast("string"),
                    F.col("pilot_row_idx").cast("string")).alias("other_ref"),
        F.lit(None).cast("string").alias("match_rule"),
    )
    out = inter.unionByName(pilots).withColumn("reference_month", month_from_path(F.col("source_file")))
    return out.where(F.col("reference_month").isNotNull()).select(*MATCH_COLUMNS)


def write_match_tables(matches: DataFrame, path: str, month: _dt.date | None = None) -> None:
    """Write match rows partitioned by month and feed.

    With a month, exactly that month is replaced: feeds without a match in the
    new rows lose their old ones, and other months stay. Without one, the whole
    table is replaced.
    """
    if month is None:
        writer = matches.write.partitionBy("reference_month", "feed")
    else:
        first = month.replace(day=1)
        writer = matches.where(F.col("reference_month") == F.lit(first)).drop("reference_month").write.partitionBy("feed")
        path = f"{path}/reference_month={first.isoformat()}"
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def read_match_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read match tables back with their partition columns typed."""
    return spark.read.schema(MATCH_SCHEMA).parquet(path).select(*MATCH_COLUMNS)
