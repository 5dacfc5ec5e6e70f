"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`) and returns a DataFrame; parameters default to
values that cover the whole listing and every month. Jobs that write (the
ingestion run, match tables, exports, ledgers) write under a fresh folder of
the session's shared work root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.functions.text import split_problem_action as _split
from groundtime.operators.blocks import block_breakdown as _block_breakdown
from groundtime.operators.feeds import FEEDS, FeedInputs, FeedSpec, SheetCheck, canonical, feed_rows
from groundtime.operators.linkage import Linkage, scan_interruptions as _scan_interruptions
from groundtime.plans import normalize as _norm
from groundtime.plans.analytics import DEFAULT_AS_OF as REPORT_AS_OF
from groundtime.sources import listing as _listing
from groundtime.sources import sheets as _sheets
from groundtime.sources.tables import Tables

# Default window of the file scan: from the first month the feeds cover to the
# current one, and at least to the end of 2026.
DEFAULT_SINCE = _dt.date(2021, 1, 1)
DEFAULT_AS_OF = max(_dt.date(2026, 12, 31), _dt.date.today())

# Feeds that have match tables; Astana and Belavia rows are never linked.
CORRELATED_FEEDS = ["azul", "klm", "wideroe", "helvetic"]


def _inputs(spark: SparkSession, folder: str, feeds: list[str] | None = None) -> tuple[Tables, FeedInputs]:
    t = Tables(spark, folder)
    return t, FeedInputs(t.feed_files, t.sheet_cells, feeds=feeds)


def _linkage(spark: SparkSession, folder: str, feeds: list[str] | None = None, month: _dt.date | None = None) -> Linkage:
    t = Tables(spark, folder)
    files = _listing.with_month(t.feed_files)
    if month is not None:
        files = files.where(F.col("reference_month") == F.lit(month.replace(day=1)))
    return Linkage(FeedInputs(files, t.sheet_cells, feeds=feeds), t.interruptions, month=month)


# ---- file discovery -------------------------------------------------------


def route_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Feed of every listed file, or the reason it has none."""
    return _listing.route_by_path(Tables(spark, folder).feed_files)


def month_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Reference month of every listed file from its numeric folders."""
    return _listing.with_month(Tables(spark, folder).feed_files.select("path"))


def scan_month_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files under the month folders of the default scan window."""
    return _listing.scan_month_folders(Tables(spark, folder).feed_files, DEFAULT_SINCE, DEFAULT_AS_OF)


def filter_since_month(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned files whose path month is on or after the start date."""
    scanned = _listing.scan_month_folders(Tables(spark, folder).feed_files, DEFAULT_SINCE, DEFAULT_AS_OF)
    return _listing.filter_since_month(scanned, DEFAULT_SINCE)


def skip_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned files the run ledger has not recorded as seen."""
    t = Tables(spark, folder)
    scanned = _listing.scan_month_folders(t.feed_files, DEFAULT_SINCE, DEFAULT_AS_OF)
    return _listing.skip_processed_files(scanned, t.file_log)


def retry_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned files plus files rejected by earlier runs, each once."""
    t = Tables(spark, folder)
    scanned = _listing.scan_month_folders(t.feed_files, DEFAULT_SINCE, DEFAULT_AS_OF)
    return _listing.retry_rejected(scanned, t.file_log, t.feed_files)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files modified more than 31 days after the end of their month."""
    return _listing.late_files(Tables(spark, folder).feed_files)


# ---- workbook grids -------------------------------------------------------


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Named cells of every data row of every sheet."""
    return _sheets.promote_header(Tables(spark, folder).sheet_cells)


def override_header(spark: SparkSession, folder: str) -> DataFrame:
    """Named cells of the repaired KLM pilot-report sheets."""
    return _sheets.override_header(Tables(spark, folder).sheet_cells)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Routed files whose sheets lack a header or a required column."""
    _, inputs = _inputs(spark, folder)
    return inputs.problems()


def _all_feed_rows(inputs: FeedInputs, feeds: list[str] | None = None) -> DataFrame:
    out = None
    for name in feeds or list(FEEDS):
        rows = feed_rows(inputs, FEEDS[name], apply_filters=False)
        out = rows if out is None else out.unionByName(rows)
    return out


def combine_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Start and release timestamps of every feed data row."""
    _, inputs = _inputs(spark, folder)
    return _all_feed_rows(inputs).select(
        "feed", "source_file", "row_idx", F.col("start_ts"), F.col("release_ts")
    )


def parse_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Reported downtime of every feed data row in hours."""
    _, inputs = _inputs(spark, folder)
    return _all_feed_rows(inputs).select(
        "feed", "source_file", "row_idx", F.col("raw_duration").alias("raw"), "downtime_hours"
    )


def prefix_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with their country prefix in the four feeds that omit it."""
    _, inputs = _inputs(spark, folder)
    parts = []
    for name in ["wideroe", "helvetic", "klm", "belavia"]:
        spec = FEEDS[name]
        rows = feed_rows(inputs, spec, apply_filters=False)
        parts.append(rows.select("feed", "source_file", "row_idx", F.col("raw_registration").alias("raw"), "registration"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- interruptions and linkage -------------------------------------------


def split_problem_action(spark: SparkSession, folder: str) -> DataFrame:
    """Problem and action text of every interruption narrative."""
    description, action = _split(F.col("narrative"))
    return Tables(spark, folder).interruptions.select(
        "problem_id", description.alias("description"), action.alias("action")
    )


def scan_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation-relevant interruptions of every month and feed operator."""
    return _scan_interruptions(Tables(spark, folder).interruptions).drop("operator_code", "reference_date")


def match_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Azul and KLM rows paired with interruptions on day, tail and chapter."""
    return _linkage(spark, folder, ["azul", "klm"]).match_interruptions()


def match_pilot_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Azul and KLM rows paired with pilot reports of the same file."""
    return _linkage(spark, folder, ["azul", "klm"]).match_pilot_reports()


def match_by_work_order(spark: SparkSession, folder: str) -> DataFrame:
    """Wideroe rows paired with interruptions on work order."""
    return _linkage(spark, folder, ["wideroe"]).match_by_work_order()


def match_either_key(spark: SparkSession, folder: str) -> DataFrame:
    """Helvetic rows paired by work order or by day, tail and chapter."""
    return _linkage(spark, folder, ["helvetic"]).match_either_key()


def block_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Cause shares and comments of every Astana block."""
    _, inputs = _inputs(spark, folder, ["astana"])
    return _block_breakdown(inputs)


# ---- normalizers -----------------------------------------------------------


def normalize_azul(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical Azul events with interruption and logbook links."""
    return _norm.normalize_azul(_linkage(spark, folder, ["azul"]))


def normalize_wideroe(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical Wideroe events with work-order interruption links."""
    return _norm.normalize_wideroe(_linkage(spark, folder, ["wideroe"]))


def normalize_helvetic(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical Helvetic events with fallback texts and interruption links."""
    return _norm.normalize_helvetic(_linkage(spark, folder, ["helvetic"]))


def normalize_astana(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical Astana events, one per block."""
    return _norm.normalize_astana(_linkage(spark, folder, ["astana"]))


def normalize_klm(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical KLM E195E2 events with interruption and pilot-report links."""
    return _norm.normalize_klm(_linkage(spark, folder, ["klm"]))


def normalize_belavia(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical unscheduled Belavia events of the stored fleet's registrations."""
    t = Tables(spark, folder)
    return _norm.normalize_belavia(_linkage(spark, folder, ["belavia"]), _norm.fleet_allow_list(t.aircraft))


# ---- ingestion -------------------------------------------------------------


def _ingest_sources(spark: SparkSession, folder: str):
    from groundtime.plans.ingest import IngestSources

    t = Tables(spark, folder)
    return IngestSources(t.feed_files, t.sheet_cells, t.interruptions, t.aircraft, t.stored_events, t.file_log)


def _run_ingest(spark: SparkSession, folder: str, state: str | None = None, params=None):
    from groundtime.plans.ingest import IngestParams, run_ingest
    from groundtime.session import fresh_dir

    params = params or IngestParams(since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF)
    return run_ingest(spark, _ingest_sources(spark, folder), params, state or fresh_dir(spark, "ingest"))


def resolve_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft id and fleet type of every normalized row of the listing."""
    from groundtime.operators.store import resolve_aircraft as _resolve

    t = Tables(spark, folder)
    link = _linkage(spark, folder)
    rows = _norm.normalize_all(link, _norm.fleet_allow_list(t.aircraft))
    return _resolve(rows, t.aircraft).select(
        "source_file", "row_idx", "problem_id", "registration", "aircraft_id", "fleet_type", "in_scope", "error"
    )


def _insert_outcomes(spark: SparkSession, folder: str, earlier: DataFrame | None = None) -> DataFrame:
    from groundtime.operators.store import insert_records as _insert
    from groundtime.operators.store import resolve_aircraft as _resolve

    t = Tables(spark, folder)
    link = _linkage(spark, folder)
    rows = _resolve(_norm.normalize_all(link, _norm.fleet_allow_list(t.aircraft)), t.aircraft)
    stored = t.stored_events if earlier is None else t.stored_events.unionByName(earlier, allowMissingColumns=True)
    return _insert(rows.where(F.col("in_scope")), stored)


def insert_records(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Insert outcome of every in-scope normalized row of the listing.

    The events inserted are appended to the table in the folder `store`, by
    default a new one. Events that it already holds count as stored.
    """
    from groundtime.plans.ingest import new_events
    from groundtime.session import fresh_dir, materialize, read_if_written

    path = f"{store or fresh_dir(spark, 'store')}/stored_events"
    outcomes = materialize(_insert_outcomes(spark, folder, read_if_written(spark, path)), "insert-outcomes")
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    new_events(outcomes, now).write.mode("append").parquet(path)
    return outcomes.select(
        "source_file", "row_idx", "problem_id", "event_description", "success", "status_code", "id"
    )


def explain_error(spark: SparkSession, folder: str) -> DataFrame:
    """Readable messages for the failed inserts of the listing."""
    from groundtime.operators.store import explain_error as _explain

    return _explain(_insert_outcomes(spark, folder))


def ingest_feeds(spark: SparkSession, folder: str, state: str | None = None, params=None) -> DataFrame:
    """One ingestion run; per-row outcomes.

    `state` is the folder that holds what earlier runs stored, logged and
    rejected, and takes what this run adds; by default a new one. `params` are
    IngestParams, by default those of the whole scan window.
    """
    return spark.read.parquet(_run_ingest(spark, folder, state, params).outcome_path)


def dead_letter_io(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected files of one ingestion run, read back from the dead-letter list."""
    from groundtime.plans.ingest import read_dead_letter

    return read_dead_letter(spark, _run_ingest(spark, folder).dead_letter_path)


def append_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows one ingestion run appended."""
    return spark.read.parquet(_run_ingest(spark, folder).ledger_path)


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every candidate file: ok with its row count, rejected with why, or no feed."""
    from groundtime.plans.ingest import file_rejects

    t = Tables(spark, folder)
    scanned = _listing.scan_month_folders(t.feed_files, DEFAULT_SINCE, DEFAULT_AS_OF)
    files = _listing.retry_rejected(scanned, t.file_log, t.feed_files)
    inputs = FeedInputs(t.feed_files, t.sheet_cells, files=files)
    link = Linkage(inputs, t.interruptions)
    rows = _norm.normalize_all(link, _norm.fleet_allow_list(t.aircraft))
    counts = rows.select("source_file", "row_idx").distinct().groupBy("source_file").agg(F.count("*").alias("n"))
    rejects = file_rejects(inputs)
    out = (
        inputs.routed.select("path", "feed")
        .join(rejects.withColumnRenamed("source_file", "path"), "path", "left")
        .join(counts.withColumnRenamed("source_file", "path"), "path", "left")
    )
    status = (
        F.when(F.col("feed").isNull(), F.lit("no feed"))
        .when(F.col("error").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "path", "feed", status.alias("status"),
        F.when(F.col("feed").isNotNull(), F.col("error")).alias("error"),
        F.when(status == "ok", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


# ---- store and review --------------------------------------------------------


def _store(spark: SparkSession, folder: str):
    from groundtime.plans.review import Store

    t = Tables(spark, folder)
    return Store(t.stored_events, t.event_code_links, t.fail_codes, t.root_codes, t.component_suppliers,
                 t.part_removals)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    from groundtime.operators.reconcile import scan_review_sheet as _scan

    return _scan(Tables(spark, folder).review_rows)


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Event columns of every stored event with a reference date."""
    from groundtime.plans.review import scan_records as _scan

    return _scan(Tables(spark, folder).stored_events, None, None)


def scan_review_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The edited review sheet with typed dates and flags."""
    return _typed(spark, folder)


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain review text of the rich-text fields of every stored event."""
    from groundtime.functions.text import html_to_text as _h
    from groundtime.operators.reconcile import RICH_TEXT_COLUMNS

    return Tables(spark, folder).stored_events.select("id", *[_h(F.col(c)).alias(c) for c in RICH_TEXT_COLUMNS])


def export_review(spark: SparkSession, folder: str, start: _dt.date | None = None, end: _dt.date | None = None,
                  target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Writes the wide review table under a timestamped name in `target` and reads it back.

    It holds the stored events whose reference date lies from `start` to `end`,
    by default all that have one. `fmt` is parquet or csv.
    """
    from groundtime.plans.review import export_review as _export, read_review_export, write_review_export as _write
    from groundtime.session import fresh_dir

    path = _write(_export(_store(spark, folder), start, end), target or fresh_dir(spark, "exports"), fmt)
    return read_review_export(spark, path, fmt)


def write_review_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the review table as CSV, the form that reviewers edit, and reads it back."""
    return export_review(spark, folder, fmt="csv")


def update_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event after patching it from the review sheet."""
    from groundtime.operators.reconcile import update_records as _update

    events, _ = _update(_typed(spark, folder), Tables(spark, folder).stored_events)
    return events


def review_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fields the review sheet would change, with old and new values."""
    from groundtime.operators.reconcile import review_diff as _diff

    return _diff(_typed(spark, folder), Tables(spark, folder).stored_events)


def review_children(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct child records per event in the review sheet."""
    from groundtime.operators.reconcile import review_children as _children

    return _children(Tables(spark, folder).review_rows)


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    from groundtime.operators.reconcile import code_names

    t = Tables(spark, folder)
    return code_names(t.fail_codes, t.root_codes)


def links_to_add(spark: SparkSession, folder: str) -> DataFrame:
    """Links the review sheet lists that the store lacks."""
    from groundtime.operators.reconcile import links_to_add as _add

    t = Tables(spark, folder)
    added, _ = _add(_typed(spark, folder), t.stored_events, t.event_code_links, _codes(spark, folder))
    return added


def links_to_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Stored links of reviewed events whose code the sheet dropped."""
    from groundtime.operators.reconcile import links_to_delete as _del

    t = Tables(spark, folder)
    return _del(_typed(spark, folder), t.stored_events, t.event_code_links, _codes(spark, folder))


def links_only_in_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored links of reviewed events whose code id the resolved sheet lacks."""
    from groundtime.operators.reconcile import links_only_in_store as _only

    t = Tables(spark, folder)
    return _only(_typed(spark, folder), t.stored_events, t.event_code_links, _codes(spark, folder))


def delete_records(spark: SparkSession, folder: str) -> DataFrame:
    """The link table after deleting the links the sheet dropped."""
    from groundtime.operators.reconcile import delete_records as _delete, links_to_delete as _del

    t = Tables(spark, folder)
    gone = _del(_typed(spark, folder), t.stored_events, t.event_code_links, _codes(spark, folder))
    return _delete(t.event_code_links, gone).select("id", "event_id", "code_id", "relation")


def upsert_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier table after upserting the sheet's supplier names."""
    from groundtime.operators.reconcile import sheet_suppliers, upsert_by_name as _upsert

    t = Tables(spark, folder)
    return _upsert(t.component_suppliers.select("id", "name"), sheet_suppliers(t.review_rows), "s")


def upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Part removals after updating known ones and inserting new ones."""
    from groundtime.operators.reconcile import upsert_by_id as _upsert

    t = Tables(spark, folder)
    return _upsert(_typed(spark, folder), t.stored_events, t.part_removals)


def sync_fail_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-code links after making each reviewed event's codes equal the sheet's."""
    from groundtime.operators.reconcile import sync_fail_codes as _sync

    t = Tables(spark, folder)
    links, _, _ = _sync(_typed(spark, folder), t.stored_events, t.event_code_links, t.fail_codes)
    return links


def sync_root_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Root-code links after cleaning and upserting the sheet's codes and suppliers."""
    from groundtime.operators.reconcile import sync_root_codes as _sync

    t = Tables(spark, folder)
    links, _, _, _ = _sync(_typed(spark, folder), t.stored_events, t.event_code_links, t.root_codes,
                           t.component_suppliers)
    return links


def sync_part_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Part removals after update, insert and deletion from the sheet."""
    from groundtime.operators.reconcile import sync_part_removals as _sync

    t = Tables(spark, folder)
    return _sync(_typed(spark, folder), t.stored_events, t.part_removals)


def apply_review(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the whole review sheet to the store; returns the events written."""
    from groundtime.plans.review import apply_review as _apply
    from groundtime.session import fresh_dir

    t = Tables(spark, folder)
    return _apply(spark, t.review_rows, _store(spark, folder), fresh_dir(spark, "review")).events


def sparse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON payload per stored event with only its supplied fields."""
    from groundtime.functions.payload import sparse_payload as _payload

    return _payload(Tables(spark, folder).stored_events)


def pad_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Two-digit chapters of the review sheet's root codes."""
    from groundtime.functions.text import pad_chapter as _pad

    raw = Tables(spark, folder).review_rows.select(F.col("root_code_chapter").alias("raw")).distinct()
    return raw.select("raw", _pad(F.col("raw")).alias("chapter"))


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned root-code and supplier names of the review sheet."""
    from groundtime.functions.text import null_sentinel

    r = Tables(spark, folder).review_rows
    pairs = r.select(F.lit("root_code_name").alias("column"), F.col("root_code_name").alias("raw")).unionByName(
        r.select(F.lit("root_code_supplier_name").alias("column"), F.col("root_code_supplier_name").alias("raw"))
    ).distinct()
    return pairs.select("column", "raw", null_sentinel(F.col("raw")).alias("value"))


def null_placeholder_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Part and serial numbers with placeholder texts nulled."""
    from groundtime.functions.text import null_placeholder_part as _np

    return Tables(spark, folder).part_removals.select(
        "id", *[_np(F.col(c)).alias(c) for c in ["part_on", "serial_off", "serial_on"]]
    )


def parse_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Review-sheet flag cells read as booleans."""
    from groundtime.functions.text import parse_flag as _flag

    r = Tables(spark, folder).review_rows
    cols = ["chargeable", "part_removal_pool", "part_removal_spares_list"]
    pairs = None
    for c in cols:
        p = r.select(F.lit(c).alias("column"), F.col(c).alias("raw"))
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.distinct().select("column", "raw", _flag(F.col("raw")).alias("flag"))


# ---- correlation and feed checks ---------------------------------------------


def correlate_month(spark: SparkSession, folder: str, month: _dt.date | None = None,
                    match_tables: str | None = None) -> DataFrame:
    """Writes the match tables of one month, or of all, and returns the rows written.

    `match_tables` is the folder of the tables; other months in it stay as they are.
    """
    written = match_table_io(spark, folder, month, match_tables)
    return written if month is None else written.where(F.col("reference_month") == F.lit(month.replace(day=1)))


def match_table_io(spark: SparkSession, folder: str, month: _dt.date | None = None,
                   match_tables: str | None = None) -> DataFrame:
    """Writes the match tables per feed and month, then reads all of them back."""
    from groundtime.plans.correlate import correlate, read_match_tables, write_match_tables
    from groundtime.session import fresh_dir

    path = match_tables or fresh_dir(spark, "match-tables")
    write_match_tables(correlate(_linkage(spark, folder, CORRELATED_FEEDS, month)), path, month)
    return read_match_tables(spark, path)


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _norm.normalize_all(_linkage(spark, folder), _norm.fleet_allow_list(t.aircraft))


def feed_event_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Downtime events reported by more than one feed row."""
    from groundtime.plans.feed_quality import feed_event_duplicates as _dups

    return _dups(_normalized(spark, folder))


def event_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows grouped into events linked by start or work order."""
    from groundtime.plans.feed_quality import event_identity_clusters as _clusters
    from groundtime.session import ensure_checkpoint_dir, materialize

    ensure_checkpoint_dir(spark)
    return _clusters(materialize(_normalized(spark, folder), "normalized"))


# ---- store reports ---------------------------------------------------------------


def downtime_by_aircraft_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stored downtime per aircraft and start month."""
    from groundtime.plans.analytics import downtime_by_aircraft_month as _f

    return _f(Tables(spark, folder).stored_events)


def aircraft_oos_hours(spark: SparkSession, folder: str, as_of: _dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Out-of-service hours per aircraft and month until `as_of`, overlaps counted once."""
    from groundtime.plans.analytics import aircraft_oos_hours as _f

    return _f(Tables(spark, folder).stored_events, as_of)


def store_interruption_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stored events with a matching interruption per operator and month."""
    from groundtime.plans.analytics import store_interruption_coverage as _f

    t = Tables(spark, folder)
    return _f(t.stored_events, t.interruptions)


def repeat_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events repeating a defect of the same aircraft system within 240 hours."""
    from groundtime.plans.analytics import repeat_defects as _f

    return _f(Tables(spark, folder).stored_events)


def open_events(spark: SparkSession, folder: str, as_of: _dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Stored events still out of service at `as_of`."""
    from groundtime.plans.analytics import open_events as _f

    return _f(Tables(spark, folder).stored_events, as_of)


def top_fail_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fail codes on most stored events per chapter."""
    from groundtime.plans.analytics import top_fail_codes as _f

    t = Tables(spark, folder)
    return _f(t.event_code_links, t.stored_events, t.fail_codes)


def supplier_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Stored downtime per supplier through root codes."""
    from groundtime.plans.analytics import supplier_downtime as _f

    t = Tables(spark, folder)
    return _f(t.event_code_links, t.stored_events, t.root_codes, t.component_suppliers)


def downtime_by_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Stored downtime per operator, chapter and year."""
    from groundtime.plans.analytics import downtime_by_chapter as _f

    return _f(Tables(spark, folder).stored_events)


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Stored links pointing at missing events or codes."""
    from groundtime.plans.analytics import orphan_links as _f

    t = Tables(spark, folder)
    return _f(t.event_code_links, t.stored_events, t.fail_codes, t.root_codes)


def approx_distinct_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tails with interruptions per operator and month."""
    from groundtime.plans.analytics import approx_distinct_tails as _f

    return _f(Tables(spark, folder).interruptions)


def approx_downtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate downtime percentiles per operator."""
    from groundtime.plans.analytics import approx_downtime_quantiles as _f

    return _f(Tables(spark, folder).stored_events)


def similar_past_events(spark: SparkSession, folder: str) -> DataFrame:
    """For each unsolved event, the earlier solved one with the most similar description."""
    from groundtime.plans.similar_events import similar_past_events as _f

    return _f(Tables(spark, folder).stored_events)


def suggest_root_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The three most probable root codes of each stored event that has none."""
    from groundtime.plans.root_code_hints import suggest_root_codes as _f

    t = Tables(spark, folder)
    return _f(t.stored_events, t.event_code_links, t.root_codes)


def assign_reports(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Each stored event with at most one interruption report, at most `days` days away."""
    from groundtime.plans.assign_reports import assign_reports as _f

    t = Tables(spark, folder)
    return _f(t.stored_events, t.interruptions, days)


def fleet_availability(spark: SparkSession, folder: str, as_of: _dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Share of fleet hours out of service per operator and month, until `as_of`."""
    from groundtime.plans.analytics import fleet_availability as _f

    t = Tables(spark, folder)
    return _f(t.stored_events, t.aircraft, as_of)


def chapter_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Months with unusually many events of an operator on one aircraft system."""
    from groundtime.plans.analytics import chapter_alerts as _f

    return _f(Tables(spark, folder).stored_events)


# ---- checks before reporting, reviewing and storing -----------------------------


def missing_feed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months for which an airline delivered no usable file."""
    from groundtime.plans.feed_quality import missing_feed_months as _f

    t = Tables(spark, folder)
    return _f(t.feed_files, t.sheet_cells)


def feed_date_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """The date layout that fits each feed file best, beside the one it is read with."""
    from groundtime.plans.feed_quality import feed_date_layouts as _f

    _, inputs = _inputs(spark, folder)
    return _f(_all_feed_rows(inputs), {spec.feed: spec.layout for spec in inputs.specs.values()})


def file_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each feed file was accepted or rejected."""
    from groundtime.plans.feed_quality import file_status_periods as _f

    return _f(Tables(spark, folder).file_log)


def feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Later feed reports that differ from the stored event."""
    from groundtime.operators.store import resolve_aircraft as _resolve
    from groundtime.plans.feed_quality import feed_corrections as _f

    t = Tables(spark, folder)
    return _f(_resolve(_normalized(spark, folder), t.aircraft), t.feed_files, t.stored_events)


def unsupported_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events that no feed file on the share reports any more, with the reason."""
    from groundtime.operators.store import resolve_aircraft as _resolve
    from groundtime.plans.feed_quality import unsupported_events as _f
    from groundtime.plans.ingest import file_rejects

    t = Tables(spark, folder)
    link = _linkage(spark, folder)
    resolved = _resolve(_norm.normalize_all(link, _norm.fleet_allow_list(t.aircraft)), t.aircraft)
    return _f(t.stored_events, resolved, t.feed_files, file_rejects(link.inputs))


def review_round_trip_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values that uploading the unedited review export would change."""
    from groundtime.operators.reconcile import review_round_trip_loss as _f

    return _f(Tables(spark, folder).stored_events.where("reference_date is not null"))


def review_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Review-sheet edits that lose to an earlier row of the same record."""
    from groundtime.operators.reconcile import review_conflicts as _f

    return _f(_typed(spark, folder), Tables(spark, folder).stored_events)


def rebuild_store(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The event store that monthly ingestion runs over the whole file share leave; `ingest_feeds` can continue from `state`."""
    from groundtime.plans.ingest import IngestParams, rebuild_store as _f

    return _f(_ingest_sources(spark, folder), IngestParams(since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF), state)


NORDIC = FeedSpec(
    feed="nordic", marker="NORDIC REGIONAL", layout="yyyy-MM-dd",
    event_sheet=SheetCheck("first sheet", ("registration", "start", "end", "hours", "station"), sheet_idx=0),
    registration="registration", start=("start", None), release=("end", None), duration="hours", mapped={"station": "station"},
)


def normalize_custom_feed(spark: SparkSession, folder: str, spec: FeedSpec = NORDIC) -> DataFrame:
    """Canonical events of a feed that the caller describes; `custom_feed_rejects` lists its files that give none."""
    t = Tables(spark, folder)
    return canonical(feed_rows(FeedInputs(t.feed_files, t.sheet_cells, feeds=[], added=(spec,)), spec))


def custom_feed_rejects(spark: SparkSession, folder: str, spec: FeedSpec = NORDIC) -> DataFrame:
    """Files of a feed that the caller describes that can't be read, each with its problem."""
    from groundtime.plans.ingest import file_rejects

    t = Tables(spark, folder)
    return file_rejects(FeedInputs(t.feed_files, t.sheet_cells, feeds=[], added=(spec,)))


# ---- reference SQL ------------------------------------------------------------
# DuckDB statements over the input tables (registered under their names) that
# state exactly what some jobs above return; the tests compare both.

SPLIT_PROBLEM_ACTION_SQL = """
SELECT problem_id,
  CASE WHEN instr(narrative, 'PROB:') > 0 AND instr(narrative, 'ACTION:') > 0
       THEN substr(narrative, 1, instr(narrative, 'ACTION:') - 1) ELSE narrative END AS description,
  CASE WHEN instr(narrative, 'PROB:') > 0 AND instr(narrative, 'ACTION:') > 0
       THEN substr(narrative, instr(narrative, 'ACTION:')) ELSE narrative END AS action
FROM interruptions
"""

ROUTE_BY_PATH_SQL = """
SELECT path, feed, CASE WHEN feed IS NULL THEN 'no parser for this file' END AS error
FROM (SELECT path,
  CASE WHEN contains(path, 'AZUL') THEN 'azul' WHEN contains(path, 'WIDEROE') THEN 'wideroe'
       WHEN contains(path, 'AIR ASTANA') THEN 'astana' WHEN contains(path, 'HELVETIC AIRWAYS') THEN 'helvetic'
       WHEN contains(path, 'BELAVIA') THEN 'belavia' WHEN contains(path, 'KLM CITYHOPPER') THEN 'klm' END AS feed
  FROM feed_files)
"""

SCAN_RECORDS_SQL = """
SELECT id, name, aircraft_id, registration, start_date, reference_date
FROM stored_events WHERE reference_date IS NOT NULL
"""

NULL_PLACEHOLDER_PARTS_SQL = """
SELECT id,
  CASE WHEN regexp_full_match(part_on, '[A-z\\\\/\\- ]+') THEN NULL ELSE part_on END AS part_on,
  CASE WHEN regexp_full_match(serial_off, '[A-z\\\\/\\- ]+') THEN NULL ELSE serial_off END AS serial_off,
  CASE WHEN regexp_full_match(serial_on, '[A-z\\\\/\\- ]+') THEN NULL ELSE serial_on END AS serial_on
FROM part_removals
"""

PARSE_FLAG_SQL = """
SELECT DISTINCT "column", raw, COALESCE(raw IN ('True', 'true', '1', 'Verdadeiro'), false) AS flag
FROM (SELECT 'chargeable' AS "column", chargeable AS raw FROM review_rows
      UNION ALL SELECT 'part_removal_pool', part_removal_pool FROM review_rows
      UNION ALL SELECT 'part_removal_spares_list', part_removal_spares_list FROM review_rows)
"""

NULL_SENTINELS_SQL = """
SELECT "column", raw,
  CASE WHEN v = '' OR v IN ('NOT CLASSIFIED', 'N/A', '0', 'NI') THEN NULL ELSE v END AS value
FROM (SELECT DISTINCT "column", raw, upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS v
      FROM (SELECT 'root_code_name' AS "column", root_code_name AS raw FROM review_rows
            UNION ALL SELECT 'root_code_supplier_name', root_code_supplier_name FROM review_rows))
"""

PAD_CHAPTER_SQL = """
SELECT raw,
  CASE WHEN regexp_full_match(t, '[0-9]+(\\.[0-9]*)?')
       THEN CASE WHEN length(w) = 1 THEN '0' || w ELSE w END END AS chapter
FROM (SELECT raw, t, regexp_replace(regexp_extract(t, '^([0-9]+)', 1), '^0+([0-9])', '\\1') AS w
      FROM (SELECT DISTINCT root_code_chapter AS raw, regexp_replace(root_code_chapter, '^\\s+|\\s+$', '', 'g') AS t
            FROM review_rows))
"""

HTML_TO_TEXT_SQL = "SELECT id, " + ", ".join(
    f"regexp_replace(regexp_replace({c}, '(?i)<br\\s*/?>', ' // ', 'g'), '<[^>\\n]*>', '', 'g') AS {c}"
    for c in [
        "header", "event_description", "action_description", "solution_description", "support_comments",
        "troubleshooting_status", "engineering_comments", "return_to_service_comments", "meeting_comments",
        "materials_comments", "quality_comments",
    ]
) + " FROM stored_events"
