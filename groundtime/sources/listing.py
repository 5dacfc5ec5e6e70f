"""Feed file discovery over a file listing (path, size_bytes, modified_at).

The listing is a DataFrame, so discovery is a filter over any number of files:
month folders are recognized in the path instead of walked one by one.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.functions.dates import month_from_path
from groundtime.functions.text import fold_ledger_name

# Path markers of the six feeds, tried in this order; the first found wins.
FEED_MARKERS = [
    ("AZUL", "azul"),
    ("WIDEROE", "wideroe"),
    ("AIR ASTANA", "astana"),
    ("HELVETIC AIRWAYS", "helvetic"),
    ("BELAVIA", "belavia"),
    ("KLM CITYHOPPER", "klm"),
]

NO_PARSER = "no parser for this file"
DEFAULT_PREFIX = "OOS"


def feed_of(path: Column, added: list[tuple[str, str]] | None = None) -> Column:
    """Feed name of a path: the first marker it contains, else null. `added` markers come last."""
    return F.coalesce(*(F.when(path.contains(marker), F.lit(feed)) for marker, feed in FEED_MARKERS + (added or [])))


def route_by_path(listing: DataFrame, added: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per path with its feed, or a null feed and an error."""
    feed = feed_of(F.col("path"), added)
    return listing.select(
        "path",
        feed.alias("feed"),
        F.when(feed.isNull(), F.lit(NO_PARSER)).alias("error"),
    )


def with_month(listing: DataFrame) -> DataFrame:
    """Adds reference_month derived from the numeric folders of the path."""
    return listing.withColumn("reference_month", month_from_path(F.col("path")))


def _month_start(d: _dt.date | str) -> Column:
    return F.trunc(F.lit(d).cast("date"), "month")


def scan_month_folders(
    listing: DataFrame,
    since: _dt.date | str,
    as_of: _dt.date | str,
    prefix: str = DEFAULT_PREFIX,
    added: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Files under an airline's '<yyyy>/<MM>/' folders in the month range.

    Months run from since's month through the month after as_of. Only the six
    airline folders and those of `added` markers count, the year and month folders must have four and two
    digits, and the file name upper-cased must start with the prefix.
    """
    folders = "|".join(re.escape(m) for m, _ in FEED_MARKERS + (added or []))
    pattern = rf"/({folders})/(\d{{4}})/(\d{{2}})/"
    path = F.col("path")
    year = F.regexp_extract(path, pattern, 2)
    month = F.regexp_extract(path, pattern, 3)
    found = path.rlike(pattern)
    folder_month = F.when(
        found & month.between("01", "12"),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )
    name = F.element_at(F.split(path, "/"), -1)
    first = _month_start(since)
    last = F.add_months(_month_start(as_of), 1)
    return (
        listing.select("path", folder_month.alias("folder_month"))
        .where(F.col("folder_month").between(first, last))
        .where(F.upper(name).startswith(prefix.upper()))
    )


def filter_since_month(candidates: DataFrame, since: _dt.date | str) -> DataFrame:
    """Candidates whose path month is on or after `since`; null months dropped."""
    return (
        with_month(candidates.select("path"))
        .where(F.col("reference_month") >= F.lit(since).cast("date"))
        .select("path", "reference_month")
    )


def seen_files(ledger: DataFrame) -> DataFrame:
    """Names recorded as seen by earlier runs (already folded)."""
    return ledger.where(F.col("entry_kind") == "seen").select(
        F.col("file_name").alias("seen_name"), F.col("logged_at").alias("seen_at")
    )


def skip_processed_files(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose folded path the ledger never recorded as seen."""
    seen = seen_files(ledger).select("seen_name").where(F.col("seen_name").isNotNull())
    return candidates.join(
        seen, fold_ledger_name(candidates["path"]) == seen["seen_name"], "left_anti"
    ).select("path")


def rejected_files(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Files to retry: rejected by an earlier run and not seen since.

    Duplicate-key rejections are not retried, since resending the same rows
    cannot succeed; files no longer in the listing are left out.
    """
    rejected = ledger.where(
        (F.col("entry_kind") == "rejected")
        & F.col("file_name").isNotNull()
        & ~F.coalesce(F.col("message").startswith("DUPLICATE_VALUE"), F.lit(False))
    ).select("file_name", "logged_at")
    seen = seen_files(ledger)
    later_seen = (fold_ledger_name(rejected["file_name"]) == seen["seen_name"]) & (
        seen["seen_at"] > rejected["logged_at"]
    )
    still_rejected = rejected.join(seen, later_seen, "left_anti").select(F.col("file_name").alias("path"))
    return still_rejected.join(listing.select("path"), "path", "left_semi").distinct()


def retry_rejected(scanned: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """This run's candidates: scanned files plus earlier rejects, each once."""
    retry = rejected_files(ledger, listing).join(scanned.select("path"), "path", "left_anti")
    return scanned.select("path", F.lit("scan").alias("source")).unionByName(
        retry.select("path", F.lit("retry").alias("source"))
    )


def late_files(listing: DataFrame, threshold_days: int = 31) -> DataFrame:
    """Files modified more than `threshold_days` after the end of their month."""
    month = month_from_path(F.col("path"))
    days_late = F.datediff(F.to_date("modified_at"), F.add_months(month, 1))
    return (
        listing.select(
            "path",
            month.alias("reference_month"),
            F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
            days_late.cast("int").alias("days_late"),
        )
        .where(F.col("reference_month").isNotNull())
        .where(F.col("days_late") > threshold_days)
    )
