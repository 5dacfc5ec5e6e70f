"""Ingestion over small hand-made feed files: outcomes, state between runs, arrival order, added feeds."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from groundtime.operators.feeds import FeedInputs, FeedSpec, SheetCheck, canonical, feed_rows
from groundtime.plans.ingest import IngestParams, IngestSources, rebuild_store, run_ingest
from groundtime.sources.sheets import cells_of, lay_out_by_file
from groundtime.streaming.jobs import run_ingest_stream, stream_events

GRID = "source_file string, sheet string, sheet_idx int, row_idx bigint, cells array<string>"
BELAVIA = ["Aircraft Registration Number", "Out of Service Type", "Aircraft Removed from Service Date", "Out of Service Time",
           "Maintenance Released Date", "Maintenance Released Time", "Airline ATA System Code (Discrepancy/Symptom)",
           "OOS Event Text", "OOS Event Corrective Action Text", "Aircraft Out of Service Station"]
DAY = dt.date(2024, 3, 5)


def path(month, name):
    return f"/share/BELAVIA/2024/{month:02}/OOS {name}.xlsx"


def row(tail, clock, text):
    return [tail, "U", "05/03/2024", clock, "06/03/2024", "10:00", "32", text, "fixed", "MSQ"]


def sheet(file, *rows, header=BELAVIA):
    return [(file, "OUT-OF-SERVICE", 0, i, cells) for i, cells in enumerate([header, *rows])]


@pytest.fixture
def sources(spark):
    """Three files made up for the test: the later one in time sorts first and repeats an event; one lacks a column."""
    files = [(path(4, "a"), 1, dt.datetime(2024, 5, 2)), (path(4, "b"), 1, dt.datetime(2024, 5, 1)), (path(3, "c"), 1, dt.datetime(2024, 4, 1))]
    grid = sheet(path(4, "a"), row("555", "08:00", "late report")) + sheet(path(3, "c"), row("555", "08:00", "x"), header=BELAVIA[:-1])
    grid += sheet(path(4, "b"), row("555", "08:00", "first seen"), row("555", "09:00", "other"), row("777", "09:00", "unknown tail"))
    day = dt.datetime(2020, 1, 1)
    return IngestSources(
        listing=spark.createDataFrame(files, "path string, size_bytes bigint, modified_at timestamp_ntz"),
        cells=spark.createDataFrame(grid, GRID),
        interruptions=spark.createDataFrame([], "problem_id bigint, problem_type string, market string, project_code string, operator_code int, "
                                                "reference_date date, event_date date, registration string, chapter string, sub_chapter string, "
                                                "work_order string, narrative string"),
        aircraft=spark.createDataFrame([("a1", "EW-555", "E-JET E2", "Belavia", day)],
                                       "id string, registration string, fleet_type string, operator string, created_at timestamp_ntz"),
        stored_events=spark.createDataFrame([], "id string, aircraft_id string, start_date date, start_time string, operator string"),
        ledger=spark.createDataFrame([], "entry_kind string, file_name string, message string, logged_at timestamp_ntz"),
    )


PARAMS = IngestParams(since=dt.date(2024, 4, 1), as_of=dt.date(2024, 4, 30), belavia_allow=["EW-555", "EW-777"])
OUTCOMES = [(path(4, "a"), 1, "inserted"), (path(4, "b"), 1, "DUPLICATE_VALUE"), (path(4, "b"), 2, "inserted")]


def outcomes(df):
    return sorted((r.source_file, r.row_idx, r.outcome) for r in df.collect())


def test_runs_continue_from_what_the_last_one_left(spark, sources, tmp_path):
    state = str(tmp_path / "state")
    first = run_ingest(spark, sources, PARAMS, state)
    assert outcomes(spark.read.parquet(first.outcome_path)) == OUTCOMES
    events = spark.read.parquet(first.events_path).orderBy("start_time").collect()
    assert [(e.operator, e.start_date, e.start_time, e.event_description) for e in events] == [
        ("Belavia", DAY, "08:00:00", "late report"), ("Belavia", DAY, "09:00:00", "other")]
    assert first.status == "FAILED"

    later = IngestParams(since=dt.date(2024, 6, 1), as_of=dt.date(2024, 6, 30), belavia_allow=PARAMS.belavia_allow)
    second = run_ingest(spark, sources, later, state)
    retried = spark.read.parquet(second.ledger_path).where("entry_kind = 'seen'").collect()
    assert [r.file_name for r in retried] == [path(4, "b")]
    assert {o for _, _, o in outcomes(spark.read.parquet(second.outcome_path))} == {"DUPLICATE_VALUE"}


def test_stream_gives_the_same_in_any_order_of_arrival_and_after_a_restart(spark, sources, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    run = lambda: run_ingest_stream(spark, landing, sources.listing.schema, sources, PARAMS, out)
    arrive = lambda name: sources.listing.where(F.col("path") == path(4, name)).coalesce(1).write.mode("append").parquet(landing)
    arrive("b")
    assert [o for _, _, o in outcomes(run())] == ["inserted", "inserted"]
    arrive("a")
    assert outcomes(run()) == OUTCOMES
    assert outcomes(run()) == OUTCOMES
    events = stream_events(spark, out).orderBy("start_time").collect()
    assert [e.event_description for e in events] == ["late report", "other"]
    written = spark.read.parquet(f"{out}/stored_events").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in written] == [2, 1], "the second batch writes only the event that it changes"


def test_a_grid_laid_out_by_file_is_read_in_part(spark, sources, tmp_path):
    grid = lay_out_by_file(sources.cells, str(tmp_path / "grid"))
    one = spark.createDataFrame([(path(4, "a"),)], "source_file string")
    part = cells_of(grid, one)
    assert part.columns == sources.cells.columns
    read = part.select("source_file", F.input_file_name().alias("file")).distinct().collect()
    every = grid.select(F.input_file_name()).distinct().count()
    assert {r.source_file for r in read} == {path(4, "a")} and len({r.file for r in read}) < every == 3
    assert "PartitionFilters: [isnotnull(file_part" in part._jdf.queryExecution().executedPlan().toString()
    run = lambda cells, name: run_ingest(spark, replace(sources, cells=cells), PARAMS, str(tmp_path / name)).outcome_path
    assert outcomes(spark.read.parquet(run(grid, "by file"))) == OUTCOMES
    assert cells_of(lay_out_by_file(sources.cells.where("false"), str(tmp_path / "none")), one).count() == 0


def test_a_feed_can_be_added_with_its_own_filter_and_conversion(spark, sources):
    names = ("tail", "from", "to", "state", "where")
    spec = FeedSpec("polar", SheetCheck("first", names, sheet_idx=0), "yyyy-MM-dd", "tail", ("from", None), ("to", None),
                    mapped={"station": "where"}, marker="POLAR AIR",
                    converters={"where": F.upper}, row_filter=lambda cell: cell("state") == "down")
    file, bad = "/share/POLAR AIR/2024/04/OOS 1.xlsx", "/share/POLAR AIR/2024/04/OOS 2.xlsx"
    grid = sheet(file, ["P-1", "2024-04-01 10:00", "2024-04-01 12:30", "down", "osl"], ["P-2", "2024-04-01", None, "up", "osl"],
                 header=[" Tail", "FROM", "to", "State", "Where "])
    grid += sheet(bad, ["x"], header=["tail", "from", "to", "state", "elsewhere"])
    listing = spark.createDataFrame([(file,), (bad,)], "path string")
    inputs = FeedInputs(listing, spark.createDataFrame(grid, GRID), feeds=[], added=(spec,))
    got = canonical(feed_rows(inputs, spec)).collect()
    assert [(r.feed, r.registration, r.start_time, r.downtime_hours, r.station) for r in got] == [("polar", "P-1", "10:00:00", 2.5, "OSL")]
    assert [(r.source_file, r.missing_column) for r in inputs.problems().collect()] == [(bad, "where")]


def test_the_rebuilt_store_keeps_what_each_first_run_stored(spark, sources):
    """A file changed at the very moment of a run belongs to it; in one run the file that sorts first wins."""
    stored = lambda src: [(r.run_at.month, r.source_file, r.row_idx, r.operator, r.event_description)
                          for r in rebuild_store(src, PARAMS).orderBy("start_time").collect()]
    a, b = path(4, "a"), path(4, "b")
    assert stored(sources) == [(5, b, 1, "Belavia", "first seen"), (5, b, 2, "Belavia", "other")]
    changed = F.when(F.col("path") == b, F.lit(dt.datetime(2024, 5, 3)).cast("timestamp_ntz")).otherwise(F.col("modified_at"))
    later = replace(sources, listing=sources.listing.withColumn("modified_at", changed))
    assert stored(later) == [(6, a, 1, "Belavia", "late report"), (6, b, 2, "Belavia", "other")]


def test_ingestion_continues_from_a_rebuilt_store(spark, sources, tmp_path):
    """The ledger names each run's files, rejected ones in every later run too; running again adds nothing."""
    state, (a, b, c) = str(tmp_path / "rebuilt"), (path(4, "a"), path(4, "b"), path(3, "c"))
    changed = F.when(F.col("path") == b, F.lit(dt.datetime(2024, 6, 3)).cast("timestamp_ntz")).otherwise(F.col("modified_at"))
    src = replace(sources, listing=sources.listing.withColumn("modified_at", changed))
    assert rebuild_store(src, PARAMS, state).count() == 2
    log = spark.read.parquet(f"{state}/file_log").where("entry_kind = 'seen'").collect()
    assert sorted((r.logged_at.month, r.file_name) for r in log) == [(5, c), (6, c), (6, a), (7, c), (7, b)]
    runs = spark.read.parquet(f"{state}/file_log").where("entry_kind = 'run'").orderBy("run").collect()
    assert [(r.logged_at.month, r.message) for r in runs] == [(m, "FAILED") for m in (5, 6, 7)]
    events = spark.read.parquet(f"{state}/stored_events").orderBy("start_time").collect()
    assert [(e.created_at.month, e.event_description) for e in events] == [(6, "late report"), (7, "other")]

    again = run_ingest(spark, src, PARAMS, state)
    assert {o for _, _, o in outcomes(spark.read.parquet(again.outcome_path))} == {"DUPLICATE_VALUE"}
    retried = spark.read.parquet(again.ledger_path).where("entry_kind = 'seen'").collect()
    assert c in {r.file_name for r in retried}

    good = replace(sources, listing=sources.listing.where(F.col("path") == a))
    rebuild_store(good, PARAMS, str(tmp_path / "good"))
    runs = spark.read.parquet(str(tmp_path / "good" / "file_log")).where("entry_kind = 'run'").collect()
    assert [(r.logged_at.month, r.message) for r in runs] == [(6, "SENT")]
    assert rebuild_store(replace(sources, listing=sources.listing.where("false")), PARAMS).count() == 0
