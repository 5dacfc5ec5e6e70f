"""Ingestion run: candidate feed files to stored events, rejects and a ledger entry.

The run scans the month folders, adds last run's rejected files, normalizes
every candidate file with its feed's rules, resolves aircraft and inserts
the in-scope rows. The per-row outcome is written once and read back, so the
appended events, the dead-letter list and the ledger all derive from the
same materialized result.

Runs share a state folder. Each adds its own part to the tables there, and
reads what the runs before it added along with the input tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundtime.functions.text import fold_ledger_name
from groundtime.operators.feeds import BREAKDOWN_COLUMNS, CANONICAL_COLUMNS, FeedInputs, FeedSpec, first_problem
from groundtime.operators.linkage import DEFAULT_OPERATOR_CODES, Linkage
from groundtime.operators.store import (
    CANDIDATE_ORDER,
    EVENT_KEY,
    UNKNOWN_REGISTRATION,
    event_id,
    insert_records,
    resolve_aircraft,
)
from groundtime.plans.normalize import fleet_allow_list, normalize_all
from groundtime.plans.review import KEEP_SPACES
from groundtime.session import fresh_dir, materialize, read_if_written
from groundtime.sources import listing as L

INSERTED = "inserted"
UNREADABLE = "unreadable"
STATUS_FAILED, STATUS_SENT, STATUS_UP_TO_DATE = "FAILED", "SENT", "UP TO DATE"

OUTCOME_COLUMNS = ["source_file", "row_idx", "feed", "aircraft_id", "start_date", "start_time", "problem_id",
                   "outcome", "event_id"]
REJECT_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("error", T.StringType())])
DEAD_LETTER_FORM = {"sep": ";", "header": "true", "escape": '"', **KEEP_SPACES}
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


@dataclass
class IngestParams:
    """Settings of one ingestion run."""

    since: _dt.date
    as_of: _dt.date
    prefix: str = L.DEFAULT_PREFIX
    belavia_allow: list[str] | None = None
    operator_codes: dict[str, int] | None = None
    run_time: _dt.datetime | None = None
    added_feeds: tuple[FeedSpec, ...] = ()


@dataclass
class IngestSources:
    """The tables an ingestion run reads."""

    listing: DataFrame
    cells: DataFrame
    interruptions: DataFrame
    aircraft: DataFrame
    stored_events: DataFrame
    ledger: DataFrame


def file_rejects(inputs: FeedInputs) -> DataFrame:
    """(source_file, error) for candidate files that give no rows.

    Files without a feed, files with no decoded cells and files failing the
    required-column check each give one reject.
    """
    routed = inputs.routed
    no_feed = routed.where(F.col("feed").isNull()).select(F.col("path").alias("source_file"), "error")
    readable = inputs.headers.select("source_file").distinct()
    with_feed = routed.where(F.col("feed").isNotNull()).select(F.col("path").alias("source_file"))
    unreadable = with_feed.join(readable, "source_file", "left_anti").select(
        "source_file", F.lit(UNREADABLE).alias("error")
    )
    failing = first_problem(inputs.problems()).join(unreadable.select("source_file"), "source_file", "left_anti")
    return no_feed.unionByName(unreadable).unionByName(failing)


def all_rejects(inputs: FeedInputs, resolved: DataFrame) -> DataFrame:
    """(source_file, error) for files that give no rows, and for those that name an unknown aircraft."""
    unknown = resolved.where(F.col("aircraft_id").isNull()).select(
        "source_file", F.lit(UNKNOWN_REGISTRATION).alias("error")
    )
    return file_rejects(inputs).unionByName(unknown).distinct()


def plan_candidates(src: IngestSources, params: IngestParams) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows to insert, rejects, candidate files) of one run."""
    markers = [(spec.marker, spec.feed) for spec in params.added_feeds]
    scanned = L.scan_month_folders(src.listing, params.since, params.as_of, params.prefix, markers)
    candidates = materialize(L.retry_rejected(scanned, src.ledger, src.listing), "candidate-files")
    inputs = FeedInputs(src.listing, src.cells, files=candidates, added=params.added_feeds)
    link = Linkage(inputs, src.interruptions, params.operator_codes or DEFAULT_OPERATOR_CODES)
    allow = params.belavia_allow if params.belavia_allow is not None else fleet_allow_list(src.aircraft)
    resolved = materialize(resolve_aircraft(normalize_all(link, allow), src.aircraft), "resolved")
    return resolved.where(F.col("in_scope")), all_rejects(inputs, resolved), candidates


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    """The run's per-row result in its published shape."""
    return outcomes.select(
        "source_file", "row_idx", "feed", "aircraft_id", "start_date", "start_time", "problem_id",
        F.when(F.col("success"), F.lit(INSERTED)).otherwise(F.col("status_code")).alias("outcome"),
        F.col("id").alias("event_id"),
    )


def new_events(outcomes: DataFrame, run_time: _dt.datetime | Column, *more: str) -> DataFrame:
    """Event-store rows for the successful inserts, with `more` columns of theirs."""
    stamp = F.lit(run_time).cast("timestamp_ntz")
    return outcomes.where(F.col("success")).select(
        F.col("id"),
        F.concat_ws(" ", F.col("registration"), F.date_format("start_date", "yyyy-MM-dd"), F.col("start_time")).alias(
            "name"
        ),
        "aircraft_id", "registration", "operator", "problem_id", "flight_number", "log_number", "start_date", "start_time",
        "release_date", "release_time", "downtime_hours", "station", "chapter", "record_type", "header",
        "event_description", "action_description", F.col("reference_month").alias("reference_date"), "source_file",
        *[F.col(c) for c in ["comments", "other_pct", "parts_pct", "manufacturer_pct", "customer_pct",
                             "troubleshooting_pct"]],
        stamp.alias("created_at"), stamp.alias("modified_at"), *more,
    )


def ledger_rows(spark: SparkSession, candidates: DataFrame, status: str, run_time: _dt.datetime) -> DataFrame:
    """One 'seen' row per candidate file and one dated 'run' row."""
    stamp = F.lit(run_time).cast("timestamp_ntz")
    seen = candidates.select(
        F.lit("seen").alias("entry_kind"), fold_ledger_name(F.col("path")).alias("file_name"),
        F.lit(None).cast("string").alias("message"), stamp.alias("logged_at"),
    )
    run = spark.createDataFrame([("run", None, status)], "entry_kind string, file_name string, message string")
    return seen.unionByName(run.withColumn("logged_at", stamp))


@dataclass
class IngestResult:
    """Where one run wrote its results."""

    outcome_path: str
    events_path: str
    dead_letter_path: str
    ledger_path: str
    status: str


def with_earlier_runs(spark: SparkSession, src: IngestSources, state: str) -> IngestSources:
    """The sources as the runs in a state folder left them.

    Stored events and ledger rows of all runs are added, and the rejects of the
    last one, to be retried. The ledger is what a run writes last, so a run that
    broke off counts for nothing.
    """
    log = read_if_written(spark, f"{state}/file_log")
    if log is None:
        return src
    finished = log.where(F.col("entry_kind") == "run").select("run", "logged_at")
    last, logged_at = finished.orderBy(F.col("run").desc()).first()
    events = spark.read.parquet(f"{state}/stored_events").join(finished.select("run"), "run", "left_semi").drop("run")
    rejected = read_dead_letter(spark, f"{state}/dead_letter/run={last}").select(
        F.lit("rejected").alias("entry_kind"), F.col("source_file").alias("file_name"),
        F.col("error").alias("message"), F.lit(logged_at).cast("timestamp_ntz").alias("logged_at"),
    )
    ledger = src.ledger.select(*LEDGER_SCHEMA.names).unionByName(log.drop("run")).unionByName(rejected)
    stored = src.stored_events.unionByName(events, allowMissingColumns=True)
    return replace(src, stored_events=stored, ledger=ledger)


def run_ingest(spark: SparkSession, src: IngestSources, params: IngestParams, state: str) -> IngestResult:
    """Run ingestion and add its outcome, new events, dead letters and ledger rows to a state folder.

    The run starts from the sources as earlier runs in the folder left them.
    Each run writes parts of its own; nothing is overwritten. The dead-letter
    list of the run replaces the previous one by being the newest; a run
    without rejects writes an empty list. Runs of one folder follow each other,
    they do not overlap.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    run_time, run = params.run_time or now.replace(microsecond=0), f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    src = with_earlier_runs(spark, src, state)
    rows, rejects, candidates = plan_candidates(src, params)
    written = materialize(insert_records(rows, src.stored_events), "ingest-outcomes")
    outcome_path = f"{state}/outcome/run={run}"
    outcome_rows(written).write.mode("errorifexists").parquet(outcome_path)
    events_path = f"{state}/stored_events/run={run}"
    new_events(written, run_time).write.mode("errorifexists").parquet(events_path)
    dead_letter_path = f"{state}/dead_letter/run={run}"
    rejects.write.mode("errorifexists").options(**DEAD_LETTER_FORM).csv(dead_letter_path)
    stats = written.agg(F.count_if(F.col("success")).alias("ins")).first()
    any_reject = not read_dead_letter(spark, dead_letter_path).isEmpty()
    status = STATUS_FAILED if any_reject else (STATUS_SENT if stats["ins"] > 0 else STATUS_UP_TO_DATE)
    ledger_path = f"{state}/file_log/run={run}"
    ledger_rows(spark, candidates, status, run_time).write.mode("errorifexists").parquet(ledger_path)
    return IngestResult(outcome_path, events_path, dead_letter_path, ledger_path, status)


def read_dead_letter(spark: SparkSession, path: str) -> DataFrame:
    """The dead-letter list written by a run."""
    return spark.read.schema(REJECT_SCHEMA).options(**DEAD_LETTER_FORM, multiLine="true", nullValue="\0").csv(path)


def rebuild_store(src: IngestSources, params: IngestParams, state: str | None = None) -> DataFrame:
    """The event store that monthly runs over the whole file share would have left.

    A run on the first of each month takes the files modified by then, up to
    those of the month after it, and retries what the run before it rejected.
    What a file gives does not change from run to run, so a retried reject adds
    nothing, and an event is what its first run stored. Hence all files are
    normalized at once, each with the time of its first run, and the first row
    of each event is kept.

    The runs' events, ledger and last reject list go to the state folder, a new
    one by default, so that `run_ingest` can continue from there.
    """
    spark = src.listing.sparkSession
    month = lambda c: F.trunc(F.to_date(c), "month")
    low, high = src.listing.agg(F.add_months(month(F.min("modified_at")), 1), F.add_months(month(F.max("modified_at")), 1)).first()
    modified = src.listing.groupBy("path").agg(F.min("modified_at").alias("modified_at"))
    files = L.scan_month_folders(src.listing, "0001-01-01", "9998-12-01", params.prefix).distinct().join(modified, "path")
    by_change = month(F.col("modified_at") - F.expr("INTERVAL 1 MICROSECOND"))
    run = F.greatest(F.lit(low).cast("date"), F.add_months(by_change, 1), F.add_months("folder_month", -1))
    runs = files.select("path", run.cast("timestamp_ntz").alias("run_at")).where(F.col("run_at") <= F.lit(high).cast("timestamp_ntz"))
    runs = materialize(runs, "rebuild-files")

    inputs = FeedInputs(src.listing, src.cells, files=runs)
    link = Linkage(inputs, src.interruptions, params.operator_codes)
    allow = params.belavia_allow if params.belavia_allow is not None else fleet_allow_list(src.aircraft)
    resolved = materialize(resolve_aircraft(normalize_all(link, allow), src.aircraft), "rebuild-rows")
    taken = runs.withColumnRenamed("path", "source_file")
    rows = resolved.where("in_scope").join(taken, "source_file")
    columns = ["run_at", "aircraft_id", "operator", *CANONICAL_COLUMNS, *BREAKDOWN_COLUMNS]
    started = F.col("start_date").isNotNull() & F.col("start_time").isNotNull()
    event = [F.when(started, F.col(c)).alias(f"_{c}") for c in EVENT_KEY]
    event += [F.when(~started, F.col(c)).alias(f"_{c}") for c in ("source_file", "row_idx")]
    first = rows.groupBy(*event).agg(F.min_by(F.struct(*columns), F.struct("run_at", *CANDIDATE_ORDER)).alias("e"))
    store = materialize(first.select("e.*"), "rebuilt-store")
    if high is not None:
        rejects = materialize(all_rejects(inputs, resolved).join(taken, "source_file"), "rebuild-rejects")
        _write_runs(store, rejects, runs, low, high, state or fresh_dir(spark, "rebuilt"))
    return store


def _write_runs(store: DataFrame, rejects: DataFrame, files: DataFrame, low: _dt.date, high: _dt.date, state: str) -> None:
    """Leave a state folder as monthly runs from `low` to `high` would have.

    The runs' names begin with the present time, so a later run follows them.
    """
    spark = store.sparkSession
    prefix = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-"
    named = lambda rows, at: rows.withColumn("run", F.concat(F.lit(prefix), F.date_format(at, "yyyyMM")))
    until = lambda day: F.sequence(day, F.lit(high), F.expr("INTERVAL 1 MONTH")).cast("array<timestamp_ntz>")

    inserted = named(store.withColumns({"id": event_id(), "success": F.lit(True)}), "run_at")
    new_events(inserted, F.col("run_at"), "run").write.mode("errorifexists").partitionBy("run").parquet(f"{state}/stored_events")
    last = f"{state}/dead_letter/run={prefix}{high:%Y%m}"
    rejects.select(*REJECT_SCHEMA.names).distinct().write.mode("errorifexists").options(**DEAD_LETTER_FORM).csv(last)

    failed = rejects.select(F.col("source_file").alias("path"), F.lit(True).alias("failed")).distinct()
    taken = F.when(F.col("failed"), until(F.to_date("run_at"))).otherwise(F.array("run_at"))
    seen = files.join(failed, "path", "left").select(
        F.lit("seen").alias("entry_kind"), fold_ledger_name(F.col("path")).alias("file_name"), F.lit(None).cast("string").alias("message"),
        F.explode(taken).alias("logged_at"),
    )
    first_reject = F.lit(rejects.agg(F.min("run_at")).first()[0]).cast("timestamp_ntz")
    months = spark.range(1).select(F.explode(until(F.lit(low))).alias("logged_at"))
    growing = store.select(F.col("run_at").alias("logged_at"), F.lit(True).alias("grew")).distinct()
    status = F.when(F.col("logged_at") >= first_reject, STATUS_FAILED).when(F.col("grew"), STATUS_SENT).otherwise(STATUS_UP_TO_DATE)
    finished = months.join(growing, "logged_at", "left").select(
        F.lit("run").alias("entry_kind"), F.lit(None).cast("string").alias("file_name"), status.alias("message"), "logged_at"
    )
    ledger = named(seen.unionByName(finished), "logged_at").repartition("run")
    ledger.write.mode("errorifexists").partitionBy("run").parquet(f"{state}/file_log")
