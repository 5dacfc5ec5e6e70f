"""Checks across feed files and rows: repeats, event identity, missing months, date layouts, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.text import fold_ledger_name, strip_leading_zeros
from groundtime.operators.clusters import connected_components
from groundtime.operators.feeds import FeedInputs
from groundtime.operators.store import DUPLICATE_VALUE, EVENT_KEY
from groundtime.sources.listing import DEFAULT_PREFIX, feed_of, scan_month_folders

NODE = ["source_file", "row_idx"]


def feed_event_duplicates(rows: DataFrame) -> DataFrame:
    """Events reported by more than one row: same tail, start date and time."""
    nodes = rows.where(F.col("start_date").isNotNull()).select(
        *NODE, "registration", "start_date", "start_time"
    ).distinct()
    return (
        nodes.groupBy("registration", "start_date", "start_time")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
        .where(F.col("rows") > 1)
    )


def event_identity_clusters(rows: DataFrame) -> DataFrame:
    """Each feed row with the representative and size of its event cluster.

    Rows link when they share tail, start date and start time, or feed and
    work order (log number); clusters are the connected components.
    """
    nodes = rows.select(*NODE, "feed", "registration", "start_date", "start_time", "log_number").distinct()
    by_start = nodes.where(
        F.col("registration").isNotNull() & F.col("start_date").isNotNull() & F.col("start_time").isNotNull()
    ).select(*NODE, F.concat_ws("|", F.lit("s"), "registration", F.col("start_date").cast("string"),
                                "start_time").alias("hub"))
    by_order = nodes.where(F.col("log_number").isNotNull()).select(
        *NODE, F.concat_ws("|", F.lit("w"), "feed", "log_number").alias("hub")
    )
    comps = connected_components(nodes.select(*NODE).distinct(), by_start.unionByName(by_order), NODE)
    return comps.select(
        *NODE, F.col("label.source_file").alias("cluster_file"), F.col("label.row_idx").alias("cluster_row_idx"),
        F.col("size").alias("cluster_size"),
    )


def missing_feed_months(listing: DataFrame, cells: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Months without a usable file, per feed, from its first file to the latest month of any feed.

    A file is usable if its sheets and columns are all there, even without rows.
    """
    files = scan_month_folders(listing, "0001-01-01", "9998-12-01", prefix).distinct()
    files = files.select("path", feed_of(F.col("path")).alias("feed"), F.col("folder_month").alias("month"))
    latest = files.agg(F.max("month")).first()[0]
    inputs = FeedInputs(listing, cells, files=files)
    usable = inputs.headers.select("source_file").distinct().join(inputs.problems(), "source_file", "left_anti")
    marked = files.join(usable.select(F.col("source_file").alias("path"), F.lit(True).alias("usable")), "path", "left")
    found = marked.groupBy("feed", "month").agg(F.count(F.lit(1)).alias("files"), F.count("usable").alias("usable"))
    months = F.sequence(F.min("month"), F.lit(latest).cast("date"), F.expr("INTERVAL 1 MONTH"))
    wanted = files.groupBy("feed").agg(months.alias("months")).select("feed", F.explode("months").alias("month"))
    missing = wanted.join(found, ["feed", "month"], "left").where("coalesce(usable, 0) = 0")
    problem = F.when(F.col("files").isNull(), "no file").otherwise("all rejected")
    return missing.select("feed", "month", problem.alias("problem"), F.coalesce("files", F.lit(0)).cast("long").alias("files"))


#: Date layouts that feeds use or may be confused with, in the order of preference, and their form.
DATE_LAYOUTS = {
    "y/M/d": r"\d{4}/\d{1,2}/\d{1,2}",
    "d/M/y": r"\d{1,2}/\d{1,2}/\d{4}",
    "M/d/y": r"\d{1,2}/\d{1,2}/\d{4}",
    "d-M-y": r"\d{1,2}-\d{1,2}-\d{4}",
    "M-d-y": r"\d{1,2}-\d{1,2}-\d{4}",
}


def feed_date_layouts(rows: DataFrame, layouts: dict[str, str]) -> DataFrame:
    """The date layout that fits most dates of each file, beside the one its feed is read with.

    `rows` have source_file, feed, start_text and release_text; `layouts` gives
    each feed's layout. Dates in ISO form fit any feed and don't count. `certain`
    tells whether no other layout fits as many; `unread` counts the dates that
    the feed's layout can't read.
    """
    texts = rows.select("source_file", "feed", F.explode(F.array("start_text", "release_text")).alias("text"))
    texts = texts.where(F.col("text").rlike(r"\S") & ~F.col("text").rlike(r"^\d{4}-\d{2}-\d{2}\z"))
    reads = {name: F.col("text").rlike(rf"^{form}\z") & F.try_to_date("text", name).isNotNull() for name, form in DATE_LAYOUTS.items()}
    counted = texts.groupBy("source_file", "feed").agg(F.count(F.lit(1)).alias("date_values"), *(F.count_if(reads[name]).alias(name) for name in reads))
    feed_layout = F.coalesce(*(F.when(F.col("feed") == feed, layout) for feed, layout in layouts.items()))
    counted = counted.withColumn("feed_layout", feed_layout)
    most = F.greatest(*(F.col(name) for name in reads))
    best = F.filter(F.array(*(F.when((F.col(name) == most) & (most > 0), name) for name in reads)), lambda name: name.isNotNull())
    own = F.coalesce(*(F.when(F.col("feed_layout") == name, F.col(name)) for name in reads))
    return counted.withColumn("best", best).select(
        "source_file",
        "feed",
        "feed_layout",
        F.when(F.array_contains("best", F.col("feed_layout")), F.col("feed_layout")).otherwise(F.get("best", F.lit(0))).alias("layout"),
        (F.size("best") == 1).alias("certain"),
        "date_values",
        (F.col("date_values") - own).alias("unread"),
    )


def file_status_periods(ledger: DataFrame) -> DataFrame:
    """Periods in which each file of the run ledger was accepted or rejected.

    Rejections for duplicate events don't count. At each time of its entries a
    file is rejected if one of them is a rejection. `until` is when its next
    period begins; `error` comes from the last time of a rejected period.
    """
    rejected = F.col("entry_kind") == "rejected"
    duplicate = rejected & F.coalesce(F.startswith("message", F.lit(DUPLICATE_VALUE)), F.lit(False))
    entries = ledger.where(F.col("file_name").isNotNull() & F.col("entry_kind").isin("seen", "rejected") & ~duplicate)
    name, at = fold_ledger_name(F.col("file_name")).alias("file_name"), F.col("logged_at").cast("timestamp_ntz").alias("at")
    times = entries.groupBy(name, at).agg(F.max(rejected).alias("rejected"), F.min(F.when(rejected, F.col("message"))).alias("error"))
    in_order = Window.partitionBy("file_name").orderBy("at")
    changed = ~F.col("rejected").eqNullSafe(F.lag("rejected").over(in_order))
    numbered = times.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(in_order))
    periods = numbered.groupBy("file_name", "period").agg(
        F.first("rejected").alias("rejected"), F.min("at").alias("since"), F.count(F.lit(1)).alias("runs"), F.max_by(F.struct("error"), "at").alias("last")
    )
    return periods.select(
        "file_name",
        F.when(F.col("rejected"), "rejected").otherwise("accepted").alias("status"),
        "since",
        F.lead("since").over(Window.partitionBy("file_name").orderBy("period")).alias("until"),
        "runs",
        "last.error",
    )


FILE_STATUS_PERIODS_SQL = """
WITH t AS (
  SELECT translate(file_name, 'ø@', 'oa') AS file_name, logged_at AS t, bool_or(entry_kind = 'rejected') AS bad,
         min(message) FILTER (WHERE entry_kind = 'rejected') AS error
  FROM file_log
  WHERE file_name IS NOT NULL AND (entry_kind = 'seen' OR entry_kind = 'rejected' AND NOT coalesce(starts_with(message, 'DUPLICATE_VALUE'), false))
  GROUP BY 1, 2
), n AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY t) - row_number() OVER (PARTITION BY file_name, bad ORDER BY t) AS island FROM t
), p AS (
  SELECT file_name, bad, min(t) AS since, max(t) AS last, count(*) AS runs FROM n GROUP BY file_name, bad, island
)
SELECT p.file_name, CASE WHEN p.bad THEN 'rejected' ELSE 'accepted' END AS status, since,
       lead(since) OVER (PARTITION BY p.file_name ORDER BY since) AS until, runs, t.error
FROM p JOIN t ON t.file_name = p.file_name AND t.t = p.last
"""


def feed_corrections(reports: DataFrame, listing: DataFrame, events: DataFrame) -> DataFrame:
    """Values in which the newest feed report of a stored event differs from the store.

    `reports` are normalized rows with their aircraft. Columns that do not
    differ, or that the report leaves empty, are null.
    """
    values = ["release_date", "release_time", "downtime_hours", "station", "chapter", "log_number", "problem_id"]
    first_problem = F.struct(F.col("problem_id").isNull(), "problem_id")
    rows = reports.dropna(subset=EVENT_KEY).groupBy(*EVENT_KEY, *NODE).agg(F.min_by(F.struct(*values), first_problem).alias("new"))
    modified = listing.groupBy(F.col("path").alias("source_file")).agg(F.max("modified_at").alias("modified_at"))
    newest = rows.join(modified, "source_file").groupBy(*EVENT_KEY).agg(
        F.max_by(F.struct(*NODE, "new"), F.struct("modified_at", *NODE)).alias("r")
    )
    both = events.select("id", *EVENT_KEY, *values).join(newest, EVENT_KEY)
    same = {c: F.col(c).eqNullSafe(F.col(f"r.new.{c}")) for c in values}
    same["chapter"] = strip_leading_zeros(F.col("chapter")).eqNullSafe(strip_leading_zeros(F.col("r.new.chapter")))
    same["downtime_hours"] = F.coalesce(F.abs(F.col("downtime_hours") - F.col("r.new.downtime_hours")) <= 0.01, F.lit(False))
    differing = [F.when(~same[c], F.col(f"r.new.{c}")).alias(c) for c in values]
    return both.select("id", "r.source_file", "r.row_idx", *differing).dropna("all", subset=values)


def unsupported_events(events: DataFrame, resolved: DataFrame, files: DataFrame, rejects: DataFrame) -> DataFrame:
    """Stored events that no row of any feed file reports any more, each with the reason.

    `resolved` holds the rows of all files with their aircraft; a row supports
    the event of its aircraft, start date and start time. An event without one
    of these has no support. `rejects` lists the files that give no rows.
    """
    supported = resolved.select(*EVENT_KEY).dropna().distinct()
    left = events.select("id", "source_file", *EVENT_KEY).join(supported, EVENT_KEY, "left_anti").select("id", "source_file")
    state = files.select(F.col("path").alias("source_file")).distinct().join(
        rejects.select("source_file", F.lit(True).alias("rejected")).distinct(), "source_file", "left"
    ).select("source_file", F.coalesce("rejected", F.lit(False)).alias("rejected"))
    reason = (
        F.when(F.col("source_file").isNull(), "no source").when(F.col("rejected").isNull(), "file missing")
        .when(F.col("rejected"), "file rejected").otherwise("not listed")
    )
    return left.join(state, "source_file", "left").select("id", "source_file", reason.alias("reason"))
