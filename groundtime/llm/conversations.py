"""Repair of chat conversations whose turns are missing, blank, repeated or cut off.

A conversation is sound if its roles read: at most one system turn, then user
and assistant in turn, starting with the user and ending with the assistant.

1. Each turn is marked with one character for its role and its fault. The marks
   of a conversation form its signature.
2. Signatures are sorted from their ends, so that those with a common ending lie
   side by side. The endings form an automaton: one node for each distinct
   ending. A node keeps, for each state of the role grammar, the lowest cost of
   repairing all that follows and the first edit that leads there. It is worked
   out once, however many conversations share it.
3. The edits are applied to the turns, which gives the repaired conversations.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.session import materialize

#: What edits cost. An unfinished turn that stays adds UNFINISHED.
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

_ROLES, _FAULTS = "suax", ("none", "blank", "duplicate", "truncated")
_FIRST = ord("A")
#: States of the role grammar: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"s": (_SYSTEM, None, None, None), "u": (_USER, _USER, None, _USER), "a": (None, None, _ASSISTANT, None), "x": (None,) * 4}
#: State after the user or assistant turn that a state calls for.
_WANTED = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}

_AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns in order, with the place of each in its conversation and its mark."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    role = F.coalesce(F.nullif(F.instr(F.lit(_ROLES[:3]), F.substr("role", F.lit(1), F.lit(1))) * (F.length("role") > 0).cast("int"), F.lit(0)), F.lit(4)) - 1
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), 1)
        .when(F.col("copy") > 1, 2)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3)
        .otherwise(0)
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.withColumn("copy", copy).select("conv_id", "turn", "role", "text", (role * 4 + fault).alias("mark"), place.alias("place"))


def _pieces(batches: Iterator[pa.RecordBatch], first: int) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """The rows of each conversation, cut at the borders of batches; whether they begin one.

    A conversation begins with the row whose place is `first`.
    """
    for batch in batches:
        places = batch["place"].to_numpy()
        cuts = sorted({0, *np.flatnonzero(places == first).tolist(), len(batch)})
        for low, high in zip(cuts, cuts[1:]):
            yield places[low] == first, batch.slice(low, high - low)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature of each conversation and the number of turn numbers that it lacks."""
    conv, marks, low, last, known = None, bytearray(), None, None, 0

    def done() -> pa.RecordBatch:
        gaps = last - low + 1 - known if known else 0
        return pa.RecordBatch.from_arrays([conv, pa.array([marks.decode("ascii")]), pa.array([gaps], pa.int64())], ["conv_id", "signature", "gaps"])

    for new, piece in _pieces(batches, 1):
        if new:
            if conv is not None:
                yield done()
            conv, marks, low, last, known = piece["conv_id"].slice(0, 1), bytearray(), None, None, 0
        marks += (piece["mark"].to_numpy() + _FIRST).astype(np.uint8).tobytes()
        turns = piece["turn"].drop_null().to_numpy()
        if len(turns):
            known += int((np.diff(turns) != 0).sum()) + (known == 0 or turns[0] != last)
            low, last = int(turns[0]) if low is None else low, int(turns[-1])
    if conv is not None:
        yield done()


class _Endings:
    """The automaton's nodes on the path of the latest signature, from the end on.

    Node k stands for the last k turns. For each grammar state it holds the cost
    to go and the edit to begin with (0: nothing left to do).
    """

    def __init__(self) -> None:
        self.costs, self.edits, self.path = array("q"), bytearray(), ""
        unreachable = 1 << 40
        self._add([(0, 0), (unreachable, 0), (unreachable, 0), (0, 0)])

    def _add(self, best: list[tuple[int, int]]) -> None:
        for _ in range(3):  # an insertion leads to another state of the same node
            best = [min(best[state], (INSERT + best[_WANTED[state]][0], ord("I"))) for state in range(4)]
        self.costs.extend(cost for cost, _ in best)
        self.edits.extend(edit for _, edit in best)

    def follow(self, backwards: str) -> None:
        """Move to a signature, read from its end, keeping the nodes it shares with the one before."""
        shared = len(commonprefix([self.path, backwards]))
        del self.costs[4 * (shared + 1) :], self.edits[4 * (shared + 1) :]
        for mark in backwards[shared:]:
            role, fault = divmod(ord(mark) - _FIRST, 4)
            after, best = self.costs[-4:], []
            for state in range(4):
                options = [(DELETE + after[state], ord("D"))]
                if _FAULTS[fault] in ("none", "truncated"):
                    stays = UNFINISHED * (_FAULTS[fault] == "truncated")
                    kept = _NEXT[_ROLES[role]][state]
                    if kept is not None:
                        options.append((stays + after[kept], ord("K")))
                    options.append((REROLE + stays + after[_WANTED[state]], ord("R")))
                best.append(min(options))
            self._add(best)
        self.path = backwards

    def audit(self) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; of equal ones that with the least letters."""
        node, state, edits = len(self.path), _START, bytearray()
        while edit := self.edits[4 * node + state]:
            edits.append(edit)
            if edit in b"KR":
                role = (ord(self.path[node - 1]) - _FIRST) // 4
                state = _WANTED[state] if edit == ord("R") else _NEXT[_ROLES[role]][state]
            elif edit == ord("I"):
                state = _WANTED[state]
            node -= edit != ord("I")
        return self.costs[4 * len(self.path)], edits.decode("ascii")


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings, found, latest = _Endings(), (), None
    for batch in batches:
        rows = []
        for backwards in batch["backwards"].to_pylist():
            if backwards != latest:
                endings.follow(backwards)
                codes = [ord(mark) - _FIRST for mark in reversed(backwards)]
                roles = "".join(_ROLES[code // 4] for code in codes)
                faults = [sum(code % 4 == k for code in codes) for k in (1, 2, 3)]
                illegal = sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))
                found, latest = (*faults, illegal, *endings.audit()), backwards
            rows.append(found)
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = [pa.int64()] * 5 + [pa.string()]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits. A conversation's rows follow the row with its edits."""
    edits, at, state, place = "", 0, _START, 0

    def inserted() -> Iterator[tuple[str, str]]:
        nonlocal at, state
        while edits[at : at + 1] == "I":
            at, state = at + 1, _WANTED[state]
            yield _NAMES[state], ""

    conv = None
    for new, piece in _pieces(batches, 0):
        out: list[tuple[str, str]] = []
        before, ended = conv, []
        if new:
            ended, ended_at = list(inserted()), place
            conv, edits, at, state, place = piece["conv_id"].slice(0, 1), piece["audit"][0].as_py(), 0, _START, 0
            piece = piece.slice(1)
        if ended:
            yield _turns(before, ended, ended_at)
        for role, text in zip(piece["role"].to_pylist(), piece["text"].to_pylist(), strict=True):
            out.extend(inserted())
            edit, at = edits[at], at + 1
            if edit == "R":
                state = _WANTED[state]
                out.append((_NAMES[state], text))
            elif edit == "K":
                state = _NEXT[role[0]][state]
                out.append((role, text))
        if out:
            yield _turns(conv, out, place)
            place += len(out)
    if conv is not None and (ended := list(inserted())):
        yield _turns(conv, ended, place)


def _turns(conv: pa.Array, turns: list[tuple[str, str]], place: int) -> pa.RecordBatch:
    roles, texts = zip(*turns, strict=True)
    ids = pa.concat_arrays([conv]).take(pa.array([0] * len(turns)))
    return pa.RecordBatch.from_arrays([ids, pa.array(range(place, place + len(turns)), pa.int64()), pa.array(roles), pa.array(texts, pa.string())], ["conv_id", "turn", "role", "text"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of each conversation, and the repaired turns.

    `turns` has conv_id, turn (its number), role and text; other columns are
    ignored. Turns are taken by number, those without one first, equal numbers by
    role and text. A turn without visible text is blank; one whose role and text
    came before is a duplicate; one that doesn't end in a full stop, exclamation
    or question mark is truncated. The first of these that holds counts. Rows
    without a conv_id form one conversation.

    Returns two tables:

    - one row for each conversation: conv_id, gaps (missing turn numbers), blank,
      duplicate, truncated, illegal (neighbours whose roles don't follow each
      other), cost and audit: one letter for each edit, K(eep), R(erole),
      D(elete) or I(nsert an empty turn). Blank turns and duplicates are always
      deleted. Among repairs of equal cost the first by letter is chosen.
    - the repaired turns: conv_id, turn (from 0), role and text.

    An empty table gives two empty tables. A conversation is read as a stream, so
    its length is no matter of memory but for one letter a turn.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = materialize(_ordered(turns), "ordered-turns")
    marks = ordered.select("conv_id", "turn", "mark", "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    signed = marks.mapInArrow(_signatures, f"conv_id {kind}, signature string, gaps long")
    backwards = materialize(signed.select("conv_id", F.reverse("signature").alias("backwards"), "gaps"), "signatures")
    alike = backwards.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards")
    audits = materialize(alike.mapInArrow(_audits, f"conv_id {kind}, {_AUDIT}"), "audits")

    edits = audits.select("conv_id", F.lit(0).alias("place"), "audit", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = edits.unionByName(ordered.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return audits, rows.mapInArrow(_repaired, f"conv_id {kind}, turn long, role string, text string")
