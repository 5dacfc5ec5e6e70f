"""Header detection, the KLM header repair, and row blocks."""

import random

from pyspark.sql import functions as F

from groundtime.operators.blocks import block_breakdown
from groundtime.operators.feeds import FeedInputs
from groundtime.operators.scan import last_marker_at_or_before
from groundtime.sources import sheets

GRID = "source_file string, sheet string, sheet_idx int, row_idx bigint, cells array<string>"


def test_header_is_first_row_with_five_cells(spark):
    rows = [
        ("f", "S", 0, 0, ["Banner report"]),
        ("f", "S", 0, 1, []),
        ("f", "S", 0, 2, [" A ", "b", "C", "d", "e", "a", None]),
        ("f", "S", 0, 3, ["1", "2", "3"]),
        ("f", "S", 0, 4, [" ", None]),
        ("g", "S", 0, 0, ["only", "four", "cells", "here"]),
    ]
    long = sheets.promote_header(spark.createDataFrame(rows, GRID)).collect()
    assert {r.source_file for r in long} == {"f"}
    got = {(r.row_idx, r.column_name): r.value for r in long}
    assert got == {(3, "a"): "1", (3, "b"): "2", (3, "c"): "3", (3, "d"): None, (3, "e"): None}
    assert {r.header_row_idx for r in long} == {2}


def test_klm_pilot_header_repair(spark):
    path = "/s/4 - EMEA/KLM CITYHOPPER/2022/07/f.xlsx"
    rows = [
        (path, "PIREP", 5, 6, [None, "Flight", "Station", None, None, None, "Report Type", "ATA"]),
        (path, "PIREP", 5, 7, ["2022-07-20", "KL1", "AMS", "PHMUW", "E195E2", "7", "Pilot", "32"]),
    ]
    long = sheets.override_header(spark.createDataFrame(rows, GRID)).collect()
    got = {r.column_name: r.value for r in long if r.row_idx == 7}
    assert got["report date"] == "2022-07-20" and got["aircraft registration"] == "PHMUW"
    assert got["tech log entry"] == "7" and got["report type"] == "Pilot"


def test_chunked_scan_matches_brute_force(spark):
    random.seed(7)
    data = []
    for f in ["a", "b"]:
        for i in range(300):
            data.append((f, i, i if random.random() < 0.1 else None))
    df = spark.createDataFrame(data, "f string, i bigint, m bigint")
    got = {(r.f, r.i): r.out for r in last_marker_at_or_before(df, ["f"], "i", "m", "out", chunk_rows=16).collect()}
    for f in ["a", "b"]:
        last = None
        for (ff, i, m) in [d for d in data if d[0] == f]:
            last = m if m is not None else last
            assert got[(f, i)] == last


def test_two_blocks_of_one_aircraft(spark):
    path = "/s/4 - EMEA/AIR ASTANA/2022/05/f.xlsx"
    header = ["a/c", "start date", "start time(utc)", "finish date", "finish time(utc)", "aog time", "station",
              "defect", "rectification action", "category", "contrib (%)", "comments"]
    blank = [None] * 9
    rows = [
        (path, "AOG", 0, 0, header),
        (path, "AOG", 0, 1, ["UP-A", "5/5/2022", "13:58", "5/5/2022", "22:26", "8.5", "CIT", "d", "r", "Other", "0.5", "x"]),
        (path, "AOG", 0, 2, blank + ["Parts Unavailability", "0.25", "y"]),
        (path, "AOG", 0, 3, blank + ["Time to receive manufacturer disposition", "TBD"]),
        (path, "AOG", 0, 4, ["UP-A", "6/5/2022", "10:00", "6/5/2022", "12:00", "2", "CIT", "d", "r", "other", "40"]),
    ]
    listing = spark.createDataFrame([(path, 1, None)], "path string, size_bytes bigint, modified_at timestamp")
    inputs = FeedInputs(listing, spark.createDataFrame(rows, GRID))
    got = {r.row_idx: r for r in block_breakdown(inputs).collect()}
    assert set(got) == {1, 4}
    assert got[1].other_pct == 50.0 and got[1].parts_pct == 25.0 and got[1].manufacturer_pct == 0.0
    assert got[1].customer_pct is None and got[1].comments == "xy"
    assert got[4].other_pct == 40.0 and got[4].parts_pct is None and got[4].comments is None
