"""Jobs over a folder of small made-up tables, with the expected rows written out."""

import datetime as dt

import pytest

from groundtime import jobs
from groundtime.plans.feed_quality import feed_event_duplicates

BELAVIA = ["Aircraft Registration Number", "Out of Service Type", "Aircraft Removed from Service Date", "Out of Service Time",
           "Maintenance Released Date", "Maintenance Released Time", "Airline ATA System Code (Discrepancy/Symptom)",
           "OOS Event Text", "OOS Event Corrective Action Text", "Aircraft Out of Service Station"]
SHARE = "/share/BELAVIA/2024"
GOOD, SPACED, SEEN, OTHER = f"{SHARE}/04/OOS a.xlsx", f"{SHARE}/04/OOS b; \"x\".xlsx ", f"{SHARE}/03/OOS ø@.xlsx", "/share/NORDIC REGIONAL/2024/04/OOS n.xlsx"
BAD_NORDIC, EMPTY_NORDIC = OTHER.replace("n.xlsx", "bad.xlsx"), OTHER.replace("n.xlsx", "empty.xlsx")
NORDIC = ["Registration", "start", "end", "hours", "station"]


def day(month, number):
    return dt.datetime(2024, month, number)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two Belavia files with one event twice, one file that lacks a column, a seen one, and a feed without rules."""
    path = str(tmp_path_factory.mktemp("tables"))
    row = lambda tail, clock: [tail, "U", "05/03/2024", clock, "06/03/2024", "10:00", "32", "text", "fixed", "MSQ"]
    sheet = lambda file, *cells: [(file, "OUT-OF-SERVICE", 0, k, line) for k, line in enumerate(cells)]
    grid = sheet(GOOD, BELAVIA, row("555", "08:00"), row("555", "08:00"), row("777", "09:00")) + sheet(SPACED, BELAVIA[:-1], row("555", "07:00"))
    grid += sheet(SEEN, BELAVIA, row("555", "08:00"), row("555", "11:00"))
    grid += sheet(OTHER, NORDIC, ["N-1", "2024-04-01 10:00", "2024-04-01 12:00", "", "osl"]) + sheet(BAD_NORDIC, [*NORDIC[:4], "place"], ["N-1"])
    files = [(GOOD, 1, day(5, 1)), (SPACED, 1, day(5, 2)), (SEEN, 1, day(7, 1)), (OTHER, 1, day(5, 3)), (BAD_NORDIC, 1, day(5, 3)), (EMPTY_NORDIC, 1, day(5, 3))]
    tables = {
        "feed_files": ("path string, size_bytes bigint, modified_at timestamp_ntz", files),
        "sheet_cells": ("source_file string, sheet string, sheet_idx int, row_idx bigint, cells array<string>", grid),
        "interruptions": ("problem_id bigint, problem_type string, market string, project_code string, operator_code int, reference_date date, "
                          "event_date date, registration string, chapter string, sub_chapter string, work_order string, narrative string, operator_name string",
                          [(k, "INTER", "C", "1902", 1, None, dt.date(2024, 1 + k % 2, 1), f"T-{k % 7}", "21", None, None, None, "Op") for k in range(40)]),
        "aircraft": ("id string, registration string, fleet_type string, operator string, created_at timestamp_ntz",
                     [("a1", "EW-555", "E-JET E2", "Belavia", day(1, 1))]),
        "stored_events": ("id string, name string, aircraft_id string, registration string, operator string, start_date date, start_time string, "
                          "downtime_hours double, reference_date date",
                          [(f"e{k}", "n", "a9", "X", "Op", dt.date(2023, 1, 1), f"00:00:{k:02}", float(k), None) for k in range(1, 11)]),
        "file_log": ("entry_kind string, file_name string, message string, logged_at timestamp_ntz",
                     [("seen", f"{SHARE}/03/OOS oa.xlsx", None, day(4, 2)), ("run", None, "SENT", day(4, 2))]),
    }
    for name, (schema, data) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(table, *columns):
    return sorted((tuple(row) for row in table.select(*columns or table.columns).collect()), key=str)


def test_discovery(spark, folder):
    assert rows(jobs.skip_processed_files(spark, folder)) == [(GOOD,), (SPACED,)]
    assert rows(jobs.filter_since_month(spark, folder)) == [(SEEN, dt.date(2024, 3, 1)), (GOOD, dt.date(2024, 4, 1)), (SPACED, dt.date(2024, 4, 1))]
    assert rows(jobs.late_files(spark, folder), "path", "days_late") == [(SEEN, 91)]


def test_inserted_events_are_appended_to_the_store(spark, folder, tmp_path):
    first = jobs.insert_records(spark, folder, str(tmp_path))
    assert rows(first, "source_file", "row_idx", "success") == [(SEEN, 1, True), (SEEN, 2, True), (GOOD, 1, False), (GOOD, 2, False)]
    stored = spark.read.parquet(f"{tmp_path}/stored_events")
    assert rows(stored, "aircraft_id", "start_time") == [("a1", "08:00:00"), ("a1", "11:00:00")]
    assert rows(jobs.insert_records(spark, folder, str(tmp_path)).where("success")) == []
    assert spark.read.parquet(f"{tmp_path}/stored_events").count() == 2
    message = "Event already exists: EW-555 starting 2024-03-05 08:00:00"
    assert rows(jobs.explain_error(spark, folder), "source_file", "row_idx", "message") == [(GOOD, 1, message), (GOOD, 2, message)]


def test_rejects(spark, folder):
    """The dead-letter list keeps separators, quotes and outer spaces of a path."""
    problem = f"missing column: {BELAVIA[-1].lower()}"
    assert rows(jobs.dead_letter_io(spark, folder)) == [(SPACED, problem)]
    assert rows(jobs.reject_report(spark, folder)) == [
        (SEEN, "belavia", "ok", None, 2), (GOOD, "belavia", "ok", None, 2), (SPACED, "belavia", "rejected", problem, 0)]
    assert rows(jobs.custom_feed_rejects(spark, folder)) == [(BAD_NORDIC, "missing column: station"), (EMPTY_NORDIC, "unreadable")]
    assert rows(jobs.normalize_custom_feed(spark, folder), "source_file", "registration", "downtime_hours", "station") == [(OTHER, "N-1", 2.0, "osl")]


def test_events_reported_twice(spark):
    at = dt.date(2024, 3, 5)
    data = [("f1", 1, "A", at, "08:00:00"), ("f1", 2, "A", at, "08:00:00"), ("f2", 1, "A", at, "08:00:00"), ("f2", 1, "A", at, "08:00:00"),
            ("f1", 3, "B", at, None), ("f2", 3, "B", at, None), ("f1", 4, "C", at, "08:00:00"), ("f1", 5, "D", None, None), ("f2", 5, "D", None, None)]
    table = spark.createDataFrame(data, "source_file string, row_idx bigint, registration string, start_date date, start_time string")
    assert rows(feed_event_duplicates(table)) == [("A", at, "08:00:00", 3, 2), ("B", at, None, 2, 2)]


def test_estimates(spark, folder):
    assert rows(jobs.approx_distinct_tails(spark, folder)) == [("Op", dt.date(2024, 1, 1), 7.0), ("Op", dt.date(2024, 2, 1), 7.0)]
    assert rows(jobs.approx_downtime_quantiles(spark, folder)) == [("Op", 10, 5.0, 9.0, 10.0)]
