"""Assigned reports, suggested codes and unsupported events on small made-up rows."""

import datetime as dt
import random

from groundtime.plans.assign_reports import assign_reports
from groundtime.plans.feed_quality import unsupported_events
from groundtime.plans.root_code_hints import suggest_root_codes

EVENTS = "id string, registration string, chapter string, start_date date"
REPORTS = "problem_id long, registration string, chapter string, event_date date, problem_type string"


def chosen(events, reports, days):
    """The pairs, made one after another over the list of all that fit."""
    key = lambda reg, chapter: ((reg or "").strip(), (chapter or "").strip().lstrip("0") or ("0" if (chapter or "").strip() else ""))
    fitting = [
        (abs((r[3] - e[3]).days), e[0], r[0], (r[3] - e[3]).days)
        for e in events for r in reports
        if e[3] and r[4] == "INTER" and key(*e[1:3]) == key(*r[1:3]) and all(key(*e[1:3])) and abs((r[3] - e[3]).days) <= days
    ]
    taken, out = set(), set()
    for _, event, report, off in sorted(fitting):
        if not taken & {event, report}:
            taken |= {event, report}
            out.add((event, report, off))
    return out


def test_reports_go_to_the_nearest_event(spark):
    chance = random.Random(11)
    for span, tails in ((12, ["A"]), (60, ["A", "A", " A", "a", "B", None, " "]), (400, ["A", "B"])):
        day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=chance.randrange(span))
        events = [(f"{chance.choice('aBé')}{k}", chance.choice(tails), chance.choice(["5", "05", "00", "0", None]), chance.choice([day(), day(), day(), None])) for k in range(250)]
        reports = [(k, chance.choice(tails), chance.choice(["5", "05 ", "0"]), day(), chance.choice(["INTER", "INTER", "DELAY"])) for k in range(250)]
        tables = spark.createDataFrame(events, EVENTS), spark.createDataFrame(reports, REPORTS)
        for days in (0, 3):
            rows = [tuple(r) for r in assign_reports(*tables, days).collect()]
            assert len(rows) == len(set(rows)) and set(rows) == chosen(events, reports, days)
    assert assign_reports(tables[0].where("false"), tables[1]).collect() == []


def coded_store(spark, telling):
    """Events of three codes, two thirds of them coded; `telling`: each code has a word of its own."""
    chance = random.Random(2)
    columns = "id string, header string, event_description string, action_description string, chapter string, component_part string, maintenance_message string"
    rows, links, code = [], [], {}
    for k in range(900):
        code[f"e{k}"] = chance.choices("pqrst", [50, 20, 15, 10, 5])[0]
        words = chance.choices([f"w{n}" for n in range(60)], k=12) + [f"own{code[f'e{k}']}"] * telling
        rows.append((f"e{k}", None, " ".join(words).title() if k % 50 else None, None, chance.choice(["21", "32", None]), None, None))
        if k % 3:
            links += [(f"e{k}", code[f"e{k}"], "root_code")] * (1 + k % 2)
    links += [("gone", "p", "root_code"), ("e0", "unknown", "root_code"), ("e3", "p", "fail_code")]
    names = [(c, f"CODE {c}") for c in "pqrstu"]
    return spark.createDataFrame(rows, columns), spark.createDataFrame(links, "event_id string, code_id string, relation string"), spark.createDataFrame(names, "id string, name string"), code


def test_codes_with_a_word_of_their_own_come_first(spark):
    events, links, names, code = coded_store(spark, True)
    rows = suggest_root_codes(events, links, names).collect()
    assert {r.event_id for r in rows} == {f"e{k}" for k in range(0, 900, 3)}
    assert len(rows) == 900 == len({(r.event_id, r["rank"]) for r in rows}) == len({(r.event_id, r.code_id) for r in rows})
    first = [r for r in rows if r["rank"] == 1 and int(r.event_id[1:]) % 50]
    assert sum(r.code_id == code[r.event_id] for r in first) >= 0.95 * len(first)
    by_rank = {(r.event_id, r["rank"]): r.probability for r in rows}
    assert all(0 <= p <= 1 and p <= by_rank.get((e, rank - 1), 1) for (e, rank), p in by_rank.items())


def test_words_without_meaning_leave_the_most_frequent_codes(spark):
    events, links, names, code = coded_store(spark, False)
    rows = suggest_root_codes(events, links, names).collect()
    assert {(r["rank"], r.root_code_name) for r in rows} == {(1, "CODE p"), (2, "CODE q"), (3, "CODE r")}
    one = suggest_root_codes(events, links.where("code_id = 's'"), names).where("event_id = 'e0'").collect()
    assert [(r["rank"], r.code_id, r.probability) for r in one] == [(1, "s", 1.0)]
    assert suggest_root_codes(events, links.where("false"), names).collect() == []


def test_events_without_a_row_name_the_reason(spark):
    day = dt.date(2024, 1, 1)
    key = "aircraft_id string, start_date date, start_time string"
    stored = [("kept", "good", "a", day, "10:00:00"), ("moved", "good", "a", day, "11:00:00"), ("no start", "good", "a", day, None),
              ("rejected", "bad", "b", day, "10:00:00"), ("deleted", "gone", "b", day, "10:00:00"), ("typed in", None, "b", day, "10:00:00"),
              ("elsewhere", "gone", "c", day, "10:00:00")]
    resolved = [("a", day, "10:00:00"), ("a", day, None), ("c", day, "10:00:00"), (None, day, "10:00:00")]
    out = unsupported_events(
        spark.createDataFrame(stored, f"id string, source_file string, {key}"), spark.createDataFrame(resolved, key),
        spark.createDataFrame([("good",), ("bad",)], "path string"), spark.createDataFrame([("bad", "x"), ("bad", "y")], "source_file string, error string"),
    )
    assert {(r.id, r.reason) for r in out.collect()} == {
        ("moved", "not listed"), ("no start", "not listed"), ("rejected", "file rejected"), ("deleted", "file missing"), ("typed in", "no source")}
