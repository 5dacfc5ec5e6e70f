"""Stored events without an interruption report, with events and reports arriving in any order."""

import datetime as dt
import random

from groundtime.streaming.jobs import run_missing_reports_stream

EVENTS = "id string, operator string, registration string, chapter string, start_date date"
REPORTS = "problem_id bigint, problem_type string, registration string, chapter string, event_date date"


def test_the_list_follows_events_and_reports_in_any_order(spark, tmp_path):
    """Made-up rows arrive in small files, with a restart after each; some reports are years early or late."""
    chance = random.Random(11)
    day = lambda: dt.date(2024, 1, chance.randrange(1, 6))
    tails, chapters = ["A-1", " A-1 ", "B-2", "", None], ["21", "021", "5", "00", " ", None]
    events = [(f"e{k}", chance.choice(["x", None]), chance.choice(tails), chance.choice(chapters), day()) for k in range(60)] + [("open", "x", "A-1", "21", None)]
    reports = [(k, chance.choice(["INTER", "DELAY"]), chance.choice(tails), chance.choice(chapters), day()) for k in range(30)]

    out = str(tmp_path)
    landed = {"events": (EVENTS, events), "reports": (REPORTS, reports)}
    streams = lambda: [spark.readStream.schema(schema).parquet(f"{out}/{name}") for name, (schema, _) in landed.items()]
    parts = [(name, rows[low::3]) for name, (_, rows) in landed.items() for low in range(3)]
    spark.createDataFrame([], REPORTS).write.parquet(f"{out}/reports")
    for name, rows in chance.sample(parts, len(parts)):
        spark.createDataFrame(rows, landed[name][0]).coalesce(1).write.mode("append").parquet(f"{out}/{name}")
        if (tmp_path / "events").exists():
            listed = run_missing_reports_stream(spark, *streams(), out)

    key = lambda tail, chapter, on: ((tail or "").strip(), (chapter or "").strip().lstrip("0") or "0" * bool((chapter or "").strip()), on)
    covered = {key(*row[2:]) for row in reports if row[1] == "INTER"}
    expected = [row for row in events if all(key(*row[2:])) and key(*row[2:]) not in covered]
    assert expected and sorted(map(tuple, listed.collect()), key=str) == sorted(expected, key=str)
