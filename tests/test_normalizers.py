"""The airlines' normalizers and match rules over small hand-made sheets, with the expected rows written out."""

import datetime as dt

import pytest

from groundtime.operators.feeds import FeedInputs
from groundtime.operators.linkage import Linkage
from groundtime.plans import normalize

GRID = "source_file string, sheet string, sheet_idx int, row_idx bigint, cells array<string>"
REPORT = ("problem_id bigint, operator_code int, registration string, chapter string, work_order string, event_date date, problem_type string, "
          "market string, project_code string, reference_date date, sub_chapter string, narrative string")
AZUL, WIDEROE, HELVETIC, ASTANA, KLM = (
    f"/share/{airline}/2024/03/OOS.xlsx" for airline in ("AZUL", "WIDEROE", "HELVETIC AIRWAYS", "AIR ASTANA", "KLM CITYHOPPER"))
MONTH, DAY, NEXT_DAY = dt.date(2024, 3, 1), dt.date(2024, 3, 5), dt.date(2024, 3, 6)


def sheet(file, name, idx, *rows, first=0):
    return [(file, name, idx, first + i, list(cells)) for i, cells in enumerate(rows)]


CELLS = [
    *sheet(AZUL, "OOS", 0,
           ("AC", "Status", "Inicio", "Termino", "time_duration", "Station", "Defect", "Chapter", "defect_description", "resolution_description"),
           ("PR-A", "AOG", "2024/03/05 08:00:00", "2024/03/06 10:30:00", "26:30", "CGH-H", "77", "05", "leak\r\nfound", "sealed"),
           ("PR-B", "AOG", "2024/03/05 08:00:00", None, None, "CGH", None, "x", None, None),
           (None, "AOG", "2024/03/05 08:00:00")),
    *sheet(AZUL, "LOGBOOKS", 1,
           ("AC", "ATA", "Reported Date", "defect_description", "resolution_description"),
           ("PR-A", "5", "05/03/2024", "smell", "looked"),
           ("PR-A", "05", "05/03/2024", "noise", "heard"),
           ("PR-A", "5", "06/03/2024", "late", "other day")),
    *sheet(WIDEROE, "Sheet1", 0,
           ("aircraft", "oos_start_date_and_time", "oos_end_date_and_time", "workordernumber", "oos_total_hrs_downtime", "workorder_ata", "ops_code",
            "workorder_desc_text", "workorder_action_text", "event_header", "flightnumber", "station"),
           ("WDA", "05/03/2024 08:00", "05/03/2024 12:00", "1200.0", "4", "32.0", "T", "gear", "greased", "GEAR", "WF1", "BGO"),
           ("LN-WDB", "05/03/2024 08:00", "05/03/2024 12:00", "0", "4", "32", "T", "gear", "greased", "GEAR", "WF2", "BGO"),
           ("LN-", "05/03/2024 08:00", "05/03/2024 12:00", "1200", "4", "32", "T", "too short", "x", "x", "x", "BGO")),
    *sheet(HELVETIC, "Export", 0,
           ("event a/c", "workorder text", "header", "workorder action", "description", "occurrence date", "occurrence time", "ready date", "ready time",
            "workorder number", "repair station", "ata chapter", "event flight number"),
           ("AZA", " ", "doors", "shut", "d", "2024/03/05", "08:00", "2024/03/05", "09:30", "55", "ZRH", "52", "LX1"),
           ("HB-AZB", "flap", "wing", None, "reset", "2024/03/05", "08:00", "2024/03/05", "09:30", None, "ZRH", "27", "LX2")),
    *sheet(ASTANA, "AOG", 0,
           ("a/c", "start date", "start time(utc)", "finish date", "finish time(utc)", "aog time", "station", "defect", "rectification action", "category",
            "contrib (%)", "comments"),
           ("UP-A", "5/3/2024", "08:00", "5/3/2024", "16:30", "8.5", "ALA", "tyre", "changed", "Other", "0.5", "x"),
           (*[None] * 9, "Parts Unavailability", "0.25", "y")),
    *sheet(KLM, "OOS", 0,
           ("a/c", "ac type", "type", "ata", "remarks", "start date", "start time", "end date", "end time", "delta", "out station"),
           ("NXA", "E195E2", "AOG", "32", "brake", "05-03-2024", "08:00", "05-03-2024", "10:00", "2:00", "AMS"),
           ("PH-NXB", "E190", "AOG", "32", "other fleet", "05-03-2024", "08:00", "05-03-2024", "10:00", "2:00", "AMS")),
    *sheet(KLM, "PIREP", 5,
           (None, "Flight", "Station", None, None, None, "Report Type", "ATA", "Cause Text", "Fix Text"),
           ("2024-03-05", "KL1", "AMS", "PHNXA", "E195E2", "7", "Pilot", "32", "worn", "replaced"),
           ("2024-03-05", "KL1", "AMS", "PHNXA", "E195E2", "8", "Cabin", "32", "no", "no"), first=6),
]


def report(problem_id, code, tail, chapter="5", order=None, day=DAY, kind="INTER", month=MONTH):
    return (problem_id, code, tail, chapter, order, day, kind, "C", "1902", month, None, None)


REPORTS = [
    report(1, 7101, "PR-A"), report(2, 7101, "PR-A", chapter="05"),
    report(3, 7101, "PR-A", day=NEXT_DAY), report(4, 7101, "PR-A", kind="DELAY"), report(5, 7505, "PR-A"),
    report(6, 7101, "PR-A", month=dt.date(2024, 4, 1)), report(7, 7101, None),
    report(10, 7202, "LN-XXX", order="1200.0"), report(11, 7202, "LN-WDB", chapter="32"), report(12, 7303, "LN-XXX", order="1200"),
    report(20, 7303, "HB-AZA", chapter="52", order="55"), report(21, 7303, "HB-AZB", chapter="27"),
    report(30, 7505, "PH-NXA", chapter="32"),
]


@pytest.fixture(scope="module")
def link(spark):
    listing = spark.createDataFrame([(f,) for f in (AZUL, WIDEROE, HELVETIC, ASTANA, KLM)], "path string")
    inputs = FeedInputs(listing, spark.createDataFrame(CELLS, GRID), feeds=["azul", "wideroe", "helvetic", "astana", "klm"])
    return Linkage(inputs, spark.createDataFrame(REPORTS, REPORT))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_azul_rows_combine_reports_and_logbook_entries(link):
    got = normalize.normalize_azul(link)
    action = "**PIREP ACTION: {} **<br />sealed"
    assert rows(got, "registration", "problem_id", "action_description") == [
        ("PR-A", "1", action.format("heard")), ("PR-A", "1", action.format("looked")),
        ("PR-A", "2", action.format("heard")), ("PR-A", "2", action.format("looked")),
        ("PR-B", None, "**PIREP ACTION:  **<br />")]
    facts = got.select("feed", "row_idx", "reference_month", "start_date", "start_time", "release_date", "release_time", "downtime_hours", "station",
                       "chapter", "log_number", "record_type", "event_description", "header", "flight_number").distinct()
    assert rows(facts, "*") == [
        ("azul", 1, MONTH, DAY, "08:00:00", NEXT_DAY, "10:30:00", 26.5, "CGH", "5", "77", "AOG", "leak<br />found", None, None),
        ("azul", 2, MONTH, DAY, "08:00:00", None, None, None, "CGH", None, None, "AOG", None, None, None)]


def test_wideroe_rows_link_by_work_order(link):
    columns = ["registration", "problem_id", "log_number", "chapter", "downtime_hours", "record_type", "event_description", "action_description", "header",
               "flight_number"]
    assert rows(normalize.normalize_wideroe(link), *columns) == [
        ("LN-WDA", "10", "1200", "32", 4.0, "T", "gear", "greased", "GEAR", "WF1"),
        ("LN-WDB", None, None, "32", 4.0, "T", "gear", "greased", "GEAR", "WF2")]


def test_helvetic_rows_fall_back_to_other_texts_and_link_by_either_key(link):
    columns = ["registration", "problem_id", "log_number", "downtime_hours", "event_description", "action_description"]
    assert rows(normalize.normalize_helvetic(link), *columns) == [
        ("HB-AZA", "20", "55", 1.5, "doors", "shut"), ("HB-AZB", "21", None, 1.5, "flap", "reset")]
    assert rows(link.match_either_key(), "problem_id", "match_rule") == [(20, "work_order"), (21, "day_registration_chapter")]


def test_astana_blocks_become_one_row(link):
    columns = ["registration", "row_idx", "downtime_hours", "event_description", "action_description", "other_pct", "parts_pct", "customer_pct", "comments",
               "chapter"]
    assert rows(normalize.normalize_astana(link), *columns) == [("UP-A", 1, 8.5, "tyre", "changed", 50.0, 25.0, None, "xy", None)]


def test_klm_rows_of_the_fleet_take_cause_and_fix_from_pilots(link):
    columns = ["registration", "problem_id", "downtime_hours", "event_description", "action_description"]
    text = "(**TYPE**: AOG)<br /><br />brake<br /><br /> **PIREP CAUSE**: worn"
    assert rows(normalize.normalize_klm(link), *columns) == [("PH-NXA", "30", 2.0, text, "replaced")]


def test_pairings(link):
    assert rows(link.match_interruptions(), "feed", "row_idx", "problem_id") == [("azul", 1, 1), ("azul", 1, 2), ("klm", 1, 30)]
    assert rows(link.match_pilot_reports(), "feed", "row_idx", "pilot_row_idx") == [("azul", 1, 1), ("azul", 1, 2), ("klm", 1, 7)]
    assert rows(link.match_by_work_order(), "row_idx", "problem_id") == [(1, 10)]
