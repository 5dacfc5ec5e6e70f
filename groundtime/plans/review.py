"""Review round trip: export stored events, then apply an edited sheet.

`apply_review` patches events and makes each listed event's fail codes, root
codes and part removals equal the sheet's, writing every changed table as a
new version under the output folder; inputs are never overwritten.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import reconcile as R


@dataclass
class Store:
    """The event store's tables."""

    events: DataFrame
    links: DataFrame
    fail_codes: DataFrame
    root_codes: DataFrame
    suppliers: DataFrame
    removals: DataFrame


def in_range(start: _dt.date | None, end: _dt.date | None) -> Column:
    """Whether an event's reference date lies in an inclusive range; a null date never does."""
    cond = F.col("reference_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("reference_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("reference_date") <= F.lit(end))
    return cond


def scan_records(events: DataFrame, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """Chosen event columns for an inclusive reference-date range; null dates dropped."""
    return events.where(in_range(start, end)).select("id", "name", "aircraft_id", "registration", "start_date", "reference_date")


def export_review(store: Store, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """The wide review table of the events in the reference-date range."""
    events = store.events.where(in_range(start, end))
    return R.export_review(events, store.links, store.fail_codes, store.root_codes, store.suppliers, store.removals)


def review_schema():
    from pyspark.sql import types as T

    types = {c: T.StringType() for c in R.REVIEW_COLUMNS}
    types.update({c: T.DateType() for c in ["start_date", "release_date", "solution_release_date"]})
    types.update({c: T.BooleanType() for c in ["chargeable", "part_removal_pool", "part_removal_spares_list"]})
    return T.StructType([T.StructField(c, types[c]) for c in R.REVIEW_COLUMNS])


# Outer spaces are part of a text. An empty text is written as "", a null as nothing.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_review_export(export: DataFrame, out_dir: str, fmt: str = "csv") -> str:
    """Write the export under a timestamped name; returns the path written."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d-%H%M%S")
    path = f"{out_dir}/review-{stamp}.{fmt}"
    writer = export.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').options(**KEEP_SPACES).csv(path)
    else:
        writer.parquet(path)
    return path


def read_review_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an export back, in the export's order."""
    if fmt == "csv":
        df = spark.read.schema(review_schema()).option("header", True).option("multiLine", True).option(
            "escape", '"'
        ).options(**KEEP_SPACES, nullValue="\0").csv(path)
    else:
        df = spark.read.parquet(path)
    return df.orderBy(F.col("start_date").asc_nulls_last(), "id")


@dataclass
class ReviewResult:
    events: DataFrame
    links: DataFrame
    fail_codes: DataFrame
    root_codes: DataFrame
    suppliers: DataFrame
    removals: DataFrame
    rejects: DataFrame


def plan_apply_review(review: DataFrame, store: Store) -> ReviewResult:
    """Lazy plans of every table after applying the sheet."""
    typed = R.scan_review_sheet(review)
    events, rejected_ids = R.update_records(typed, store.events)
    _, fail_codes, links = R.sync_fail_codes(typed, store.events, store.links, store.fail_codes)
    _, root_codes, suppliers, links = R.sync_root_codes(typed, store.events, links, store.root_codes, store.suppliers)
    removals = R.sync_part_removals(typed, store.events, store.removals)
    _, unresolved = R.links_to_add(typed, store.events, store.links, R.code_names(fail_codes, root_codes))
    rejects = rejected_ids.select(F.lit("unknown event id").alias("problem"), F.col("event_id").alias("value")).unionByName(
        unresolved.select(F.concat(F.lit("unresolved "), F.col("relation")).alias("problem"),
                          F.col("code_name").alias("value"))
    )
    return ReviewResult(events, links, fail_codes, root_codes, suppliers, removals, rejects)


def apply_review(spark: SparkSession, review: DataFrame, store: Store, out_dir: str) -> ReviewResult:
    """Apply the sheet and write each resulting table; returns the written tables."""
    plan = plan_apply_review(review, store)
    out = {}
    for name in ["events", "links", "fail_codes", "root_codes", "suppliers", "removals", "rejects"]:
        path = f"{out_dir}/{name}"
        getattr(plan, name).write.mode("errorifexists").parquet(path)
        out[name] = spark.read.parquet(path)
    return ReviewResult(**out)
