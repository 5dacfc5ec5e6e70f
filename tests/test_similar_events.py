"""Similar past events against a comparison of all pairs, on made-up descriptions."""

import contextlib
import datetime as dt
import io
import random
import re

from groundtime.plans.similar_events import similar_past_events


def compared(rows, threshold):
    words = {id: {w.lower() for w in re.findall(r"[^\W_]+", re.sub("<[^>]*>", "", re.sub("(?i)<br />", " ", text or "")))} for id, text, _, _ in rows}
    out = set()
    for id, _, day, fix in rows:
        found = []
        for past, _, past_day, past_fix in rows:
            if not (fix or "").strip() and (past_fix or "").strip() and day and past_day and past_day < day and words[id] and words[past]:
                share = len(words[id] & words[past]) / len(words[id] | words[past])
                if share >= threshold:
                    found.append((-share, -past_day.toordinal(), past))
        if found:
            share, _, past = min(found)
            out.add((id, past, -share))
    return out


def test_equals_comparing_all_pairs(spark):
    chance = random.Random(4)
    vocabulary = ["pump", "Öl", "leak", "valve", "the", "gear", "LH", "3", "seal", "door", "fan", "rh"]
    rank = [1 / (k + 1) for k in range(len(vocabulary))]
    rows = []
    for k in range(260):
        text = chance.choice([" ", ", ", "<br />", " - "]).join(chance.choices(vocabulary, rank, k=chance.randrange(1, 12)))
        day = chance.choice([None, *(dt.date(2024, 1, d) for d in range(1, 20))])
        rows.append((f"e{k:03}", chance.choice([text, text.upper(), f"<p>{text}</p>"]), day, chance.choice([None, "", " ", "replaced", "reset"])))
    rows += [("none", None, dt.date(2024, 2, 1), None), ("marks", "?!", dt.date(2024, 2, 1), None), ("fixed", "?!", dt.date(2024, 1, 1), "x")]
    table = spark.createDataFrame(rows, "id string, event_description string, start_date date, solution_description string")
    for threshold in (0.6, 0.75):
        found = {tuple(row) for row in similar_past_events(table, threshold).collect()}
        assert found == compared(rows, threshold) and len(found) > 50
    assert similar_past_events(table.where("false")).collect() == []


def test_blocks_and_a_large_vocabulary_change_nothing(spark):
    chance = random.Random(5)
    rows = []
    for k in range(300):
        # Made-up words; every third description repeats most of an earlier one.
        words = [f"w{chance.randrange(900)}" for _ in range(chance.randrange(3, 90))]
        if k % 3 == 2:
            words = rows[chance.randrange(k)][1].split()
            words = words[: max(1, int(len(words) * chance.uniform(0.5, 1)))] + ["extra"]
        rows.append((f"e{k:03}", " ".join(words), dt.date(2024, 1, chance.randrange(1, 20)), chance.choice([None, "reset"])))
    table = spark.createDataFrame(rows, "id string, event_description string, start_date date, solution_description string")
    expected = compared(rows, 0.6)
    assert len(expected) > 20
    for block_rows in (20, 1000):
        assert {tuple(row) for row in similar_past_events(table, block_rows=block_rows).collect()} == expected


def test_pairs_are_not_written_to_disk(spark):
    table = spark.createDataFrame([("a", "pump leak", dt.date(2024, 1, 1), "x")], "id string, event_description string, start_date date, solution_description string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        similar_past_events(table).explain()
    plan = out.getvalue()
    assert "Generate" not in plan
    compared_in_place = plan[plan.index("MapInArrow") : plan.index("CartesianProduct")]
    assert "Exchange" not in compared_in_place
