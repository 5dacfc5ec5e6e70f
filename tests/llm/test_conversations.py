"""Conversation repair against a search over all edit sequences. All turns are made up for the test."""

import heapq
import random
import re

import pytest

from groundtime.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def searched(turns):
    """Cheapest edits by trying all, cheapest and then first by letter first; with the repaired turns."""
    seen, faults = set(), []
    for role, text in turns:
        if not (text or "").strip():
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.rstrip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, made = heapq.heappop(queue)
        roles = "".join((role or " ")[0] for role, _ in made)
        if not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and not SOUND.fullmatch(roles + "ua"):
            continue
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, list(made), faults
        for role in ("user", "assistant"):
            if len(made) < len(turns) + 3:
                heapq.heappush(queue, (cost + 5, edits + "I", at, (*made, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, made))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (more, edits + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (more + 1, edits + "R", at + 1, (*made, (other, text))))


def test_repairs_equal_a_search_over_all_edits(spark):
    chance = random.Random(5)
    talks = {}
    for conv in range(80):
        roles = [chance.choice(["system", "user", "assistant", "user", "assistant", "tool"]) for _ in range(chance.randrange(1, 6))]
        talks[conv] = [(role, chance.choice(["Yes.", "No!", "and then", " \t", f"Line {turn}."])) for turn, role in enumerate(roles)]
    rows = [(conv, 2 * turn, role, text, "clash") for conv, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    audits, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {row.conv_id: row for row in audits.collect()}
    after = {}
    for row in sorted(repaired.collect(), key=lambda row: (row.conv_id, row.turn)):
        after.setdefault(row.conv_id, []).append((row.role, row.text))
    assert found.keys() == talks.keys()
    for conv, talk in talks.items():
        cost, edits, made, faults = searched(talk)
        row = found[conv]
        assert (row.cost, row.audit, after.get(conv, [])) == (cost, edits, made), talk
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
        pairs = [a[0][0] + b[0][0] for a, b in zip(talk, talk[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.gaps == len(talk) - 1


def test_odd_rows(spark):
    """Nulls, turns without a number, repeated rows, a long talk, and rows without a conversation."""
    rows = [(1, None, "user", "First.", None), (1, 0, None, "Nobody.", None), (1, 5, "assistant", None, None)]
    rows += [(2, 1, "user", "Hi.", None), (2, 1, "user", "Hi.", None), (2, 2, "assistant", "Yes?", None)]
    rows += [(3, turn, ("user", "assistant")[turn % 2], f"Word {turn}.", None) for turn in range(30_000)]
    rows += [(None, 3, "", "Hm.", None), (4, None, "user", "Alone.", None)]
    audits, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {row.conv_id: row for row in audits.collect()}
    assert found[1][1:] == (4, 1, 0, 0, 2, 3, "KRD")
    assert found[2][1:] == (0, 0, 1, 0, 1, 2, "KDK")
    assert found[3][1:] == (0, 0, 0, 0, 0, 0, "K" * 30_000)
    assert found[None][1:] == (0, 0, 0, 0, 0, 2, "D") and found[4].audit == "D" and found[4].gaps == 0
    assert repaired.where("conv_id = 3").count() == 30_000
    assert [(r.turn, r.role, r.text) for r in repaired.where("conv_id = 1").orderBy("turn").collect()] == [(0, "user", "First."), (1, "assistant", "Nobody.")]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_empty_table(spark, kind):
    audits, repaired = repair_conversations(spark.createDataFrame([], SCHEMA.replace("conv_id long", f"conv_id {kind}")))
    assert audits.count() == repaired.count() == 0
