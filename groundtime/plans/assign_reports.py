"""One-to-one assignment of interruption reports to stored events."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.text import clean_key, strip_leading_zeros
from groundtime.operators.linkage import INTERRUPTION_TYPE
from groundtime.session import materialize

_CELL = ["registration", "chapter", "day"]


def _nearest_first(days: int):
    """Pairs of one stretch of days, nearest first; no day of it holds both free events and free reports."""

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        free = defaultdict(deque)
        for number, day in sorted(zip(*(rows.loc[rows["id"].isna(), c].astype("int64") for c in ("problem_id", "day")), strict=True)):
            free[day].append(number)
        waiting = sorted(zip(*(rows.loc[rows["id"].notna(), c] for c in ("id", "day")), strict=True))
        found = []
        for distance in range(1, days + 1):
            left = []
            for event, day in waiting:
                near = [d for d in (day - distance, day + distance) if free.get(d)]
                if near:
                    best = min(near, key=lambda d: free[d][0])
                    found.append((event, free[best].popleft(), best - day))
                else:
                    left.append((event, day))
            waiting = left
        return pd.DataFrame(found, columns=["id", "problem_id", "days_off"])

    return pairs


def assign_reports(events: DataFrame, interruptions: DataFrame, days: int = 3) -> DataFrame:
    """Each event with at most one report of its aircraft and chapter, at most `days` days away.

    The nearest pairs are made first; among equally near ones the smallest event
    id goes first and takes the smallest problem_id. Rows without an id, a day,
    a registration or a chapter are left free.

    On one day, the n-th event simply gets the n-th report. After that a day
    holds free events or free reports, never both, and only as many of them
    matter as the days around it can take. What is left falls apart into short
    stretches of days, each settled in one task; a stretch never spans two
    aircraft or chapters.
    """
    keys = [clean_key(F.col("registration")).alias("registration"), strip_leading_zeros(clean_key(F.col("chapter"))).alias("chapter")]
    since_epoch = lambda c: F.unix_date(c).alias("day")
    asking = events.select(*keys, since_epoch("start_date"), "id", F.lit(None).cast("long").alias("problem_id")).where("id is not null")
    reports = interruptions.where(F.col("problem_type") == INTERRUPTION_TYPE)
    reports = reports.select(*keys, since_epoch("event_date"), F.lit(None).cast("string").alias("id"), "problem_id").where("problem_id is not null")
    rows = asking.unionByName(reports).dropna(subset=_CELL).distinct()

    place = F.row_number().over(Window.partitionBy(*_CELL, F.isnull("id")).orderBy("id", "problem_id"))
    slots = rows.withColumn("place", place).groupBy(*_CELL, "place").agg(F.max("id").alias("id"), F.max("problem_id").alias("problem_id"))
    slots = materialize(slots, "report-slots")
    same_day = slots.where("id is not null and problem_id is not null").select("id", "problem_id", F.lit(0).alias("days_off"))

    free = slots.where("id is null or problem_id is null")
    cells = free.groupBy(*_CELL).agg(F.count("id").alias("events"), F.count("problem_id").alias("reports"), F.min("place").alias("first"))
    by_day = Window.partitionBy("registration", "chapter").orderBy("day")
    around = by_day.rangeBetween(-days, days)
    wanted = F.when(F.col("events") > 0, F.sum("reports").over(around)).otherwise(F.sum("events").over(around))
    cells = cells.select(*_CELL, "first", wanted.alias("wanted")).where("wanted > 0")
    cells = cells.withColumn("apart", (F.col("day") - F.lag("day").over(by_day) > days).cast("int"))
    cells = cells.withColumn("stretch", F.coalesce(F.sum("apart").over(by_day), F.lit(0))).drop("apart")
    left = free.join(cells, _CELL).where("place < first + wanted")
    near = left.groupBy("registration", "chapter", "stretch").applyInPandas(_nearest_first(days), "id string, problem_id long, days_off int")
    return same_day.unionByName(near)
