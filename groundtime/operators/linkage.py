"""Record linkage: downtime rows paired with interruptions and pilot reports.

All links are equi-joins on cleaned keys, so Spark hashes or broadcasts them
and adaptive execution splits a skewed key (one tail holds a large share of
the rows). Null keys never match. A pairing by either of two keys is two
equi-joins and a union, never an OR condition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.functions.dates import date_part, parse_day
from groundtime.functions.text import (
    clean_key,
    compact_registration,
    split_problem_action,
    strip_leading_zeros,
    strip_ws,
)
from groundtime.operators.feeds import AZUL, KLM, FeedInputs, feed_rows
from groundtime.session import materialize
from groundtime.sources.sheets import cell

# Operator code of each feed in the interruption database.
DEFAULT_OPERATOR_CODES = {
    "azul": 7101,
    "wideroe": 7202,
    "helvetic": 7303,
    "astana": 7404,
    "klm": 7505,
    "belavia": 7606,
}

# The interruption reports the correlation reads.
INTERRUPTION_TYPE = "INTER"
INTERRUPTION_MARKET = "C"
INTERRUPTION_PROJECTS = ["1902", "1952"]

RULE_DAY_REG_CHAPTER = "day_registration_chapter"
RULE_WORK_ORDER = "work_order"

PAIR_COLUMNS = ["feed", "source_file", "row_idx", "problem_id", "match_rule"]


def scan_interruptions(
    interruptions: DataFrame,
    month: _dt.date | str | None = None,
    operator_codes: list[int] | None = None,
    problem_type: str = INTERRUPTION_TYPE,
    market: str = INTERRUPTION_MARKET,
    projects: list[str] | None = None,
) -> DataFrame:
    """Interruptions of one reference month (or of every month) for the feeds.

    The reference date must equal the month's first day. With no month, every
    report dated on a first of month qualifies, which is all months at once.
    """
    projects = INTERRUPTION_PROJECTS if projects is None else projects
    codes = list(DEFAULT_OPERATOR_CODES.values()) if operator_codes is None else operator_codes
    cond = (
        (F.col("problem_type") == problem_type)
        & (F.col("market") == market)
        & F.col("project_code").isin(*projects)
        & F.col("operator_code").isin(*codes)
    )
    if month is None:
        cond = cond & (F.dayofmonth("reference_date") == 1)
    else:
        cond = cond & (F.col("reference_date") == F.trunc(F.lit(month).cast("date"), "month"))
    description, action = split_problem_action(F.col("narrative"))
    return interruptions.where(cond).select(
        "problem_id",
        "registration",
        "chapter",
        "sub_chapter",
        "work_order",
        "event_date",
        description.alias("interruption_description"),
        action.alias("interruption_action"),
        "operator_code",
        "reference_date",
    )


def _operator_code(feed: Column, codes: dict[str, int]) -> Column:
    expr = None
    for name, code in codes.items():
        expr = F.when(feed == name, F.lit(code)) if expr is None else expr.when(feed == name, F.lit(code))
    return expr


def _keyed_interruptions(scanned: DataFrame) -> DataFrame:
    return scanned.select(
        "problem_id",
        F.col("reference_date").alias("i_month"),
        F.col("operator_code").alias("i_code"),
        F.col("event_date").alias("i_day"),
        strip_ws(F.col("registration")).alias("i_reg"),
        strip_leading_zeros(strip_ws(F.col("chapter"))).alias("i_chapter"),
        F.regexp_replace(strip_ws(F.col("work_order")), r"\.0+$", "").alias("i_work_order"),
    )


def _keyed_events(events: DataFrame, codes: dict[str, int]) -> DataFrame:
    return events.select(
        "feed",
        "source_file",
        "row_idx",
        "reference_month",
        _operator_code(F.col("feed"), codes).alias("e_code"),
        F.to_date("start_ts").alias("e_day"),
        "registration",
        "chapter",
        "log_number",
    )


def pair_by_day_registration_chapter(events: DataFrame, scanned: DataFrame, codes: dict[str, int]) -> DataFrame:
    """Events and interruptions of the same month, operator, day, tail and chapter."""
    e = _keyed_events(events, codes)
    i = _keyed_interruptions(scanned)
    cond = (
        (e["reference_month"] == i["i_month"])
        & (e["e_code"] == i["i_code"])
        & (e["e_day"] == i["i_day"])
        & (e["registration"] == i["i_reg"])
        & (e["chapter"] == i["i_chapter"])
    )
    return e.join(i, cond, "inner").select(
        "feed", "source_file", "row_idx", "problem_id", F.lit(RULE_DAY_REG_CHAPTER).alias("match_rule")
    )


def pair_by_work_order(events: DataFrame, scanned: DataFrame, codes: dict[str, int]) -> DataFrame:
    """Events and interruptions of the same month and operator sharing a work order."""
    e = _keyed_events(events, codes)
    i = _keyed_interruptions(scanned)
    cond = (
        (e["reference_month"] == i["i_month"])
        & (e["e_code"] == i["i_code"])
        & (e["log_number"] == i["i_work_order"])
    )
    return e.join(i, cond, "inner").select(
        "feed", "source_file", "row_idx", "problem_id", F.lit(RULE_WORK_ORDER).alias("match_rule")
    )


def pair_either_key(events: DataFrame, scanned: DataFrame, codes: dict[str, int]) -> DataFrame:
    """One row per (row, interruption) matched by work order or by day, tail and chapter.

    Work order wins when both rules hold.
    """
    by_order = pair_by_work_order(events, scanned, codes)
    by_day = pair_by_day_registration_chapter(events, scanned, codes).join(
        by_order.select("source_file", "row_idx", "problem_id"), ["source_file", "row_idx", "problem_id"], "left_anti"
    )
    return by_order.unionByName(by_day)


def azul_pilot_reports(inputs: FeedInputs) -> DataFrame:
    """Logbook rows of Azul files, keyed for matching."""
    rows = inputs.sheet_rows("azul", AZUL.pilot_sheet)
    return rows.select(
        "source_file",
        F.col("sheet_idx").alias("pilot_sheet_idx"),
        F.col("row_idx").alias("pilot_row_idx"),
        parse_day(date_part(cell("reported date")), "d/M/y").alias("p_day"),
        clean_key(cell("ac")).alias("p_reg"),
        strip_leading_zeros(clean_key(cell("ata"))).alias("p_chapter"),
        cell("defect_description").alias("pilot_description"),
        cell("resolution_description").alias("pilot_action"),
    )


def klm_pilot_reports(inputs: FeedInputs) -> DataFrame:
    """Pilot-raised rows of the repaired KLM report sheet, keyed for matching."""
    rows = inputs.sheet_rows("klm", KLM.pilot_sheet)
    return rows.where(clean_key(cell("report type")) == "Pilot").select(
        "source_file",
        F.col("sheet_idx").alias("pilot_sheet_idx"),
        F.col("row_idx").alias("pilot_row_idx"),
        parse_day(date_part(cell("report date")), "yyyy-MM-dd").alias("p_day"),
        clean_key(cell("aircraft registration")).alias("p_reg"),
        strip_leading_zeros(clean_key(cell("ata"))).alias("p_chapter"),
        cell("cause text").alias("pilot_description"),
        cell("fix text").alias("pilot_action"),
    )


def pair_pilot_reports(events: DataFrame, reports: DataFrame, compact: bool) -> DataFrame:
    """Events and pilot reports of the same file, day, tail and chapter."""
    reg = compact_registration(F.col("registration")) if compact else F.col("registration")
    e = events.select("feed", "source_file", "row_idx", F.to_date("start_ts").alias("e_day"),
                      reg.alias("e_reg"), F.col("chapter").alias("e_chapter"))
    cond = (
        (e["source_file"] == reports["source_file"])
        & (e["e_day"] == reports["p_day"])
        & (e["e_reg"] == reports["p_reg"])
        & (e["e_chapter"] == reports["p_chapter"])
    )
    return e.join(reports, cond, "inner").select(
        "feed", e["source_file"], "row_idx", "pilot_sheet_idx", "pilot_row_idx", "pilot_description", "pilot_action"
    )


class Linkage:
    """Match tables of every feed over one set of inputs."""

    def __init__(self, inputs: FeedInputs, interruptions: DataFrame, codes: dict[str, int] | None = None,
                 month: _dt.date | None = None):
        self.inputs = inputs
        self.codes = dict(DEFAULT_OPERATOR_CODES if codes is None else codes)
        self.scanned = scan_interruptions(interruptions, month, list(self.codes.values()))
        self._events: DataFrame | None = None
        self._pilots: dict[str, DataFrame] = {}

    def all_events(self) -> DataFrame:
        """Every feed's rows before enrichment, built in one job and written once."""
        if self._events is None:
            parts = [feed_rows(self.inputs, spec) for spec in self.inputs.specs.values()]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            self._events = materialize(union, "feed-events")
        return self._events

    def events(self, feed: str) -> DataFrame:
        """A feed's rows before enrichment."""
        return self.all_events().where(F.col("feed") == feed)

    def interruption_pairs(self, feed: str) -> DataFrame:
        return pair_by_day_registration_chapter(self.events(feed), self.scanned, self.codes)

    def match_interruptions(self) -> DataFrame:
        return self.interruption_pairs("azul").unionByName(self.interruption_pairs("klm"))

    def pilot_pairs(self, feed: str) -> DataFrame:
        if feed not in self._pilots:
            if feed == "azul":
                pairs = pair_pilot_reports(self.events("azul"), azul_pilot_reports(self.inputs), compact=False)
            else:
                pairs = pair_pilot_reports(self.events("klm"), klm_pilot_reports(self.inputs), compact=True)
            self._pilots[feed] = pairs
        return self._pilots[feed]

    def match_pilot_reports(self) -> DataFrame:
        return self.pilot_pairs("azul").unionByName(self.pilot_pairs("klm"))

    def match_by_work_order(self) -> DataFrame:
        return pair_by_work_order(self.events("wideroe"), self.scanned, self.codes)

    def match_either_key(self) -> DataFrame:
        return pair_either_key(self.events("helvetic"), self.scanned, self.codes)
