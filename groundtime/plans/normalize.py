"""The six feed normalizers: feed rows to canonical downtime events.

Each normalizer reads the feed's data rows (files that pass the required
column check), applies the common rules of `feed_rows`, links interruptions
and pilot reports, and projects the canonical event columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.operators.blocks import block_breakdown
from groundtime.operators.feeds import (
    BREAKDOWN_COLUMNS,
    STORED_FLEET_TYPE,
    canonical,
)
from groundtime.operators.linkage import Linkage

ROW_KEY = ["source_file", "row_idx"]


def _with_problem(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per interruption pair of a row; rows without pairs keep one null."""
    p = pairs.select(*ROW_KEY, F.col("problem_id").cast("string").alias("problem_id"))
    return rows.join(p, ROW_KEY, "left")


def _with_pilot(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    p = pairs.select(*ROW_KEY, "pilot_description", "pilot_action")
    return rows.join(p, ROW_KEY, "left")


def normalize_wideroe(link: Linkage) -> DataFrame:
    """Wideroe rows, one per work-order interruption pair (or one with none)."""
    rows = link.events("wideroe")
    return canonical(_with_problem(rows, link.match_by_work_order()))


def normalize_helvetic(link: Linkage) -> DataFrame:
    """Helvetic rows with fallback texts, one per interruption pair."""
    rows = link.events("helvetic")
    return canonical(_with_problem(rows, link.match_either_key()))


def normalize_belavia(link: Linkage, allow_list: list[str] | DataFrame | None = None) -> DataFrame:
    """Unscheduled Belavia events of the allow-listed registrations.

    `allow_list` is a list of registrations or a one-column DataFrame of them.
    With none, the allow-list is the registrations the fleet table marks as
    the stored fleet type, kept as a semi join rather than a collected list.
    """
    rows = link.events("belavia")
    if isinstance(allow_list, list):
        rows = rows.where(F.col("registration").isin(*allow_list))
    else:
        allowed = allow_list
        if allowed is None:
            raise ValueError("pass an allow-list or the aircraft table")
        rows = rows.join(allowed.select(F.col(allowed.columns[0]).alias("registration")).distinct(),
                         "registration", "left_semi")
    return canonical(rows)


def fleet_allow_list(aircraft: DataFrame) -> DataFrame:
    """Registrations of the stored fleet type, as a one-column DataFrame."""
    return aircraft.where(F.col("fleet_type") == STORED_FLEET_TYPE).select("registration")


def normalize_astana(link: Linkage) -> DataFrame:
    """One Astana event per block, with its cause shares and comments."""
    rows = link.events("astana")
    breakdown = block_breakdown(link.inputs, only_passing=True).select(*ROW_KEY, *BREAKDOWN_COLUMNS)
    return canonical(rows.join(breakdown, ROW_KEY, "left"), BREAKDOWN_COLUMNS)


def normalize_klm(link: Linkage) -> DataFrame:
    """KLM E195E2 rows, one per combination of interruption and pilot-report pairs.

    The event text labels the event type, repeats the remarks once and adds
    the pilot report's cause; the action is the report's fix text.
    """
    rows = link.events("klm")
    rows = _with_pilot(_with_problem(rows, link.interruption_pairs("klm")), link.pilot_pairs("klm"))
    cause = F.coalesce(F.col("pilot_description"), F.lit(""))
    event_text = F.concat(F.col("event_description"), F.lit("\n\n **PIREP CAUSE**: "), cause)
    rows = rows.withColumns({"event_description": event_text, "action_description": F.col("pilot_action")})
    return canonical(rows)


def normalize_azul(link: Linkage) -> DataFrame:
    """Azul rows, one per combination of interruption and logbook pairs.

    The action names the logbook's action ahead of the resolution text.
    """
    rows = link.events("azul")
    rows = _with_pilot(_with_problem(rows, link.interruption_pairs("azul")), link.pilot_pairs("azul"))
    action = F.concat(
        F.lit("**PIREP ACTION: "),
        F.coalesce(F.col("pilot_action"), F.lit("")),
        F.lit(" **\n"),
        F.coalesce(F.col("action_description"), F.lit("")),
    )
    return canonical(rows.withColumn("action_description", action))


def normalize_all(link: Linkage, belavia_allow: list[str] | DataFrame) -> DataFrame:
    """The union of the six normalizers and of added feeds, breakdown columns null outside Astana."""
    parts = [
        normalize_azul(link),
        normalize_wideroe(link),
        normalize_helvetic(link),
        normalize_astana(link),
        normalize_klm(link),
        normalize_belavia(link, belavia_allow),
        *(canonical(link.events(feed)) for _, feed in link.inputs.markers),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
