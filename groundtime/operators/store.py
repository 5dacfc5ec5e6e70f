"""Event-store operations expressed as DataFrame transformations.

The store's mutations are pure functions from (table, changes) to new rows
and per-row outcomes; callers write the results as new table versions.
Ids are hashes of natural keys, so a retried or replayed write produces the
same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.operators.feeds import STORED_FLEET_TYPE

DUPLICATE_VALUE = "DUPLICATE_VALUE"
UNKNOWN_REGISTRATION = "UNKNOWN REGISTRATION"
EVENT_KEY = ["aircraft_id", "start_date", "start_time"]
CANDIDATE_ORDER = ["source_file", "row_idx", "problem_id", "event_description"]


def hashed_id(*parts: Column, prefix: str = "") -> Column:
    """An 18-character id derived from the given values (nulls included)."""
    text = F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    return F.concat(F.lit(prefix), F.substring(F.sha2(text, 256), 1, 18 - len(prefix)))


def latest_aircraft(aircraft: DataFrame) -> DataFrame:
    """One aircraft per registration: the most recently created one."""
    return aircraft.groupBy("registration").agg(
        F.max_by(F.struct("id", "fleet_type", "operator"), F.col("created_at")).alias("a")
    ).select("registration", F.col("a.id").alias("aircraft_id"), "a.fleet_type", "a.operator")


def resolve_aircraft(rows: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Adds aircraft_id, fleet_type, operator, in_scope and error to normalized rows.

    Registrations compare exactly. The fleet table is small and fixed in
    size, so the join is left to adaptive execution, which broadcasts it.
    """
    out = rows.join(latest_aircraft(aircraft), "registration", "left")
    return out.withColumns(
        {
            "in_scope": F.coalesce(F.col("fleet_type") == STORED_FLEET_TYPE, F.lit(False)),
            "error": F.when(F.col("aircraft_id").isNull(), F.lit(UNKNOWN_REGISTRATION)),
        }
    )


def _ordering() -> Column:
    return F.struct(*[F.col(c) for c in CANDIDATE_ORDER])


def has_event_key() -> Column:
    """Whether a row names an aircraft and a start, and so can repeat another row's event."""
    return F.col("aircraft_id").isNotNull() & F.col("start_date").isNotNull() & F.col("start_time").isNotNull()


def event_id() -> Column:
    """The id that a candidate's event gets: the same for all candidates of one event."""
    by_key = hashed_id(*[F.col(c) for c in EVENT_KEY], prefix="e")
    return F.when(has_event_key(), by_key).otherwise(hashed_id(*[F.col(c) for c in CANDIDATE_ORDER], prefix="n"))


def insert_records(candidates: DataFrame, stored: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Outcome of inserting each candidate event: success, status_code and id.

    A candidate fails with DUPLICATE_VALUE when its (aircraft, start date,
    start time) key is already stored or an earlier candidate has it, in
    (source_file, row_idx, problem_id, event_description) order with nulls
    first. A key with a null part never collides with another row's, but the
    same row is not stored twice: its id is already there. The first candidate of
    each key is found with a partial aggregation (a hot key costs one small
    row per task), and only exact ties are ranked by a window. Callers that keep
    the first candidate of each event pass them as `first`.
    """
    keyed = candidates.withColumns({"_ord": _ordering(), "_has_key": has_event_key()})
    if first is None:
        firsts = keyed.where("_has_key").groupBy(*EVENT_KEY).agg(F.min("_ord").alias("_first"))
    else:
        firsts = first.where(has_event_key()).select(*EVENT_KEY, _ordering().alias("_first"))
    stored_keys = stored.select(*EVENT_KEY).where(has_event_key()).distinct().withColumn("_stored", F.lit(True))
    joined = keyed.join(firsts, EVENT_KEY, "left").join(stored_keys, EVENT_KEY, "left")
    tied = joined.where(F.col("_has_key") & F.col("_ord").eqNullSafe(F.col("_first")))
    rest = joined.where(~(F.col("_has_key") & F.col("_ord").eqNullSafe(F.col("_first"))))
    tie_order = [F.col(c).asc_nulls_first() for c in candidates.columns]
    ranked = tied.withColumn("_rank", F.row_number().over(Window.partitionBy(*EVENT_KEY).orderBy(*tie_order)))
    first_flag = ranked.withColumn("_is_first", F.col("_rank") == 1).drop("_rank")
    others = rest.withColumn("_is_first", ~F.col("_has_key"))
    both = first_flag.unionByName(others)
    new_id = event_id()
    if "id" in stored.columns:
        keyless = stored.where(F.coalesce(*(F.when(F.col(c).isNull(), F.lit(True)) for c in EVENT_KEY)))
        again = keyless.select(F.col("id").alias("_id")).distinct().withColumn("_again", F.lit(True))
        both = both.withColumn("_id", new_id).join(again, "_id", "left")
        both = both.withColumn("_stored", F.coalesce("_stored", "_again")).drop("_id", "_again")
    success = F.col("_is_first") & F.col("_stored").isNull()
    return both.withColumns(
        {
            "success": success,
            "status_code": F.when(~success, F.lit(DUPLICATE_VALUE)),
            "id": F.when(success, new_id),
        }
    ).drop("_ord", "_has_key", "_first", "_stored", "_is_first")


def explain_error(outcomes: DataFrame) -> DataFrame:
    """Readable messages for failed inserts; duplicates name tail and start."""
    dup = F.col("status_code") == DUPLICATE_VALUE
    message = F.concat(
        F.lit("Event already exists: "),
        F.coalesce(F.col("registration"), F.lit("")),
        F.lit(" starting "),
        F.coalesce(F.date_format("start_date", "yyyy-MM-dd"), F.lit("")),
        F.lit(" "),
        F.coalesce(F.col("start_time"), F.lit("")),
    )
    return outcomes.where(~F.col("success")).select(
        "source_file", "row_idx", "problem_id", "status_code", F.when(dup, message).alias("message")
    )
