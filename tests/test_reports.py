"""Store reports against plain Python versions, and checks of feeds and review sheets, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from groundtime.operators import reconcile as R
from groundtime.plans.analytics import aircraft_oos_hours, fleet_availability, repeat_defects
from groundtime.plans.feed_quality import feed_corrections, feed_date_layouts, missing_feed_months

EVENTS = "id string, aircraft_id string, chapter string, start_date date, start_time string, release_date date, release_time string"
AS_OF = dt.datetime(2024, 3, 10, 12)


@pytest.fixture(scope="module")
def events(spark):
    chance = random.Random(5)
    rows = []
    for i in range(300):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=chance.randrange(1800))
        end = start + dt.timedelta(hours=chance.choice([0, 1, 5, 24, 50, 400]) * chance.random() // 1)
        clock = lambda t: chance.choice([None, f"{t:%H:%M:%S}"]) if t.hour == 0 else f"{t:%H:%M:%S}"
        rows.append((f"e{i:03}", chance.choice("abc"), chance.choice(["21", "021", "32"]), start.date(), clock(start), end.date(), clock(end)))
    rows += [("open", "a", "5", dt.date(2024, 3, 9), None, None, None), ("no start", "a", "5", None, None, None, None)]
    return spark.createDataFrame(rows, EVENTS)


def moment(day, clock):
    return dt.datetime.fromisoformat(f"{day} {clock or '00:00:00'}")


def test_oos_hours_count_each_hour_once(spark, events):
    covered = set()
    for e in events.where("start_date is not null").collect():
        at, end = moment(e.start_date, e.start_time), min(AS_OF, moment(e.release_date, e.release_time) if e.release_date else AS_OF)
        while at < end:
            covered.add((e.aircraft_id, at))
            at += dt.timedelta(hours=1)
    want = {}
    for aircraft, hour in covered:
        want[aircraft, hour.date().replace(day=1)] = want.get((aircraft, hour.date().replace(day=1)), 0) + 1
    got = {(r.aircraft_id, r.month): r for r in aircraft_oos_hours(events, AS_OF).collect()}
    assert {k: round(r.oos_hours, 6) for k, r in got.items()} == want
    march = got["a", dt.date(2024, 3, 1)]
    assert march.share == pytest.approx(march.oos_hours / (9 * 24 + 12))

    fleet = spark.createDataFrame([("a", "X", "E-JET E2"), ("b", "X", "E-JET E2"), ("c", "Y", "other"), ("d", None, "E-JET E2")],
                                  "id string, operator string, fleet_type string")
    rows = {(r.operator, r.month.month): r for r in fleet_availability(events, fleet, AS_OF).collect()}
    assert set(rows) == {(o, m) for o in ("X", None) for m in (1, 2, 3)}
    assert rows["X", 1].oos_hours == pytest.approx(want["a", dt.date(2024, 1, 1)] + want["b", dt.date(2024, 1, 1)])
    assert (rows["X", 1].fleet_hours, rows[None, 3].oos_share) == (2 * 744, 0)


def test_repeat_defects_find_the_latest_earlier_event(events):
    rows = sorted((r.aircraft_id, r.chapter.lstrip("0"), moment(r.start_date, r.start_time), r.id) for r in events.where("start_date is not null").collect())
    want = {b[3]: a[3] for a, b in zip(rows, rows[1:]) if a[:2] == b[:2] and b[2] - a[2] <= dt.timedelta(hours=20)}
    assert {r.id: r.previous_id for r in repeat_defects(events, 20).collect()} == want


def test_missing_months_run_to_the_latest_month_of_any_feed(spark):
    path = lambda airline, month: f"/s/{airline}/2024/{month:02}/OOS.xlsx"
    names = ["ac", "status", "inicio", "termino", "time_duration", "station", "defect", "chapter", "defect_description", "resolution_description"]
    logbook = ["ac", "ata", "reported date", "defect_description", "resolution_description"]
    files = [path("AZUL", 1), path("AZUL", 3), path("BELAVIA", 4)]
    grid = [(files[0], "OOS", 0, 0, names), (files[0], "LOGBOOKS", 1, 0, logbook), (files[1], "OOS", 0, 0, names)]
    cells = spark.createDataFrame(grid, "source_file string, sheet string, sheet_idx int, row_idx bigint, cells array<string>")
    got = missing_feed_months(spark.createDataFrame([(f,) for f in files], "path string"), cells).collect()
    assert sorted((r.feed, r.month.month, r.problem, r.files) for r in got) == [
        ("azul", 2, "no file", 0), ("azul", 3, "all rejected", 1), ("azul", 4, "no file", 0), ("belavia", 4, "all rejected", 1)]


def test_corrections_come_from_the_newest_report(spark):
    day = dt.date(2024, 1, 5)
    values = "release_date date, release_time string, downtime_hours double, station string, chapter string, log_number string, problem_id string"
    key = "aircraft_id string, start_date date, start_time string"
    stored = spark.createDataFrame([("e1", "a", day, "10:00:00", day, None, 5.0, "OSL", "05", None, None)], f"id string, {key}, {values}")
    reports = [("old", 1, "a", day, "10:00:00", day, None, 9.0, "BGO", "5", None, None), ("new", 1, "a", day, "10:00:00", day, "12:00:00", 5.005, None, "5", None, "9"),
               ("new", 1, "a", day, "10:00:00", day, "12:00:00", 5.005, None, "5", None, "10")]
    listing = spark.createDataFrame([("old", dt.datetime(2024, 2, 1)), ("new", dt.datetime(2024, 2, 2))], "path string, modified_at timestamp_ntz")
    got = feed_corrections(spark.createDataFrame(reports, f"source_file string, row_idx bigint, {key}, {values}"), listing, stored).collect()
    assert [tuple(r) for r in got] == [("e1", "new", 1, None, "12:00:00", None, None, None, None, "10")]


def test_review_losses_and_conflicts(spark):
    events = spark.createDataFrame([("e1", "a<br>b", None), ("e2", "plain", False), ("e3", "<p></p>", True)], "id string, header string, chargeable boolean")
    for c in R.RICH_TEXT_COLUMNS[1:]:
        events = events.withColumn(c, F.lit(None).cast("string"))
    lost = sorted(tuple(r) for r in R.review_round_trip_loss(events).collect())
    assert lost == [("e1", "chargeable", None, "false"), ("e1", "header", "a<br>b", "a // b")]

    edits = [{"id": "e1", "header": "first"}, {"id": "e1", "header": "second", "part_removal_name": "P", "part_removal_part_on": "1"},
             {"id": "e1", "header": "second", "part_removal_name": "P ", "part_removal_part_on": "2", "root_code_name": "R", "root_code_chapter": "5"},
             {"id": "gone", "header": "x", "root_code_name": "r", "root_code_chapter": "6"}, {"id": "gone", "header": "y"}]
    rows = [("s", i, *(edit.get(c) for c in R.REVIEW_COLUMNS)) for i, edit in enumerate(edits)]
    sheet = spark.createDataFrame(rows, "sheet_file string, row_idx bigint, " + ", ".join(f"{c} string" for c in R.REVIEW_COLUMNS))
    got = sorted((r.entity, r.event_id, r.name, r.column_name, r.kept_value, r.lost_value) for r in R.review_conflicts(R.scan_review_sheet(sheet), events).collect())
    assert got == [("event", "e1", None, "header", "first", "second"), ("part_removal", "e1", "P", "part_removal_part_on", "1", "2"),
                   ("root_code", None, "R", "root_code_chapter", "05", "06")]


def test_date_layouts_follow_from_all_dates_of_a_file(spark):
    """Layouts by file: swapped days and months, a tie, junk, and dates that any layout may be missing."""
    rows = [("us", "klm", "3-25-2024", "3-1-2024"), ("us", "klm", "2024-03-25", " "), ("tie", "belavia", "1/2/2024", None),
            ("tie", "belavia", "3/4/2024", "TBD"), ("none", "azul", "31/2/2024", None), ("iso", "azul", "2024-01-01", None),
            ("own", "belavia", "30/1/2024", "1/30/2024"), ("other", "azul", "1/2/2024", None), ("wide", "azul", "2024/1/2", "2024/001/2")]
    table = spark.createDataFrame(rows, "source_file string, feed string, start_text string, release_text string")
    found = {row.source_file: tuple(row)[2:] for row in feed_date_layouts(table, {"klm": "d-M-y", "belavia": "d/M/y", "azul": "y/M/d"}).collect()}
    assert found == {
        "us": ("d-M-y", "M-d-y", True, 2, 1),
        "tie": ("d/M/y", "d/M/y", False, 3, 1),
        "none": ("y/M/d", None, False, 1, 1),
        "own": ("d/M/y", "d/M/y", False, 2, 1),
        "other": ("y/M/d", "d/M/y", False, 1, 1),
        "wide": ("y/M/d", "y/M/d", True, 2, 1),
    }
