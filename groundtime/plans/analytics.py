"""Downtime reports over the event store.

Aggregations combine map-side before their shuffle; windows are partitioned
by aircraft and a stretch of time, so none grows with the years stored. Each query whose result can be stated exactly in SQL carries that
statement as a constant, used by the tests as an independent check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.dates import hours_between, start_timestamp
from groundtime.functions.text import strip_leading_zeros, strip_ws
from groundtime.operators.feeds import STORED_FLEET_TYPE

DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, 0, 0, 0)
REPEAT_WINDOW_HOURS = 240.0
TOP_CODES = 10


def downtime_by_aircraft_month(events: DataFrame) -> DataFrame:
    """Events, summed downtime and open events per aircraft and start month."""
    return (
        events.where(F.col("start_date").isNotNull() & F.col("aircraft_id").isNotNull())
        .groupBy("aircraft_id", F.trunc("start_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("downtime_hours").alias("downtime_hours"),
            F.count_if(F.col("release_date").isNull()).alias("open_events"),
        )
    )


DOWNTIME_BY_AIRCRAFT_MONTH_SQL = """
SELECT aircraft_id, CAST(date_trunc('month', start_date) AS DATE) AS month, COUNT(*) AS events,
       SUM(downtime_hours) AS downtime_hours, COUNT(*) FILTER (WHERE release_date IS NULL) AS open_events
FROM stored_events
WHERE start_date IS NOT NULL AND aircraft_id IS NOT NULL
GROUP BY 1, 2
"""


def event_intervals(events: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """(aircraft_id, s, e): out-of-service interval of each event, ending by as_of."""
    start = start_timestamp(F.col("start_date"), F.col("start_time"))
    end = F.when(F.col("release_date").isNull(), F.lit(as_of).cast("timestamp_ntz")).otherwise(
        start_timestamp(F.col("release_date"), F.col("release_time"))
    )
    cap = F.lit(as_of).cast("timestamp_ntz")
    return (
        events.where(F.col("start_date").isNotNull() & F.col("aircraft_id").isNotNull())
        .select("aircraft_id", start.alias("s"), F.least(end, cap).alias("e"))
        .where(F.col("e") > F.col("s"))
    )


def _full_days(intervals: DataFrame) -> DataFrame:
    """Days that an interval covers whole, as one bit for each day of a month."""
    first = F.to_date("s")
    first = F.when(F.col("s") == first.cast("timestamp_ntz"), first).otherwise(F.date_add(first, 1))
    days = intervals.select("aircraft_id", first.alias("first"), F.to_date("e").alias("stop")).where("first < stop")
    months = F.sequence(F.trunc("first", "month"), F.trunc(F.date_sub("stop", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    cut = days.select("*", F.explode(months).alias("month")).withColumns(
        {"first": F.greatest("first", "month"), "stop": F.least("stop", F.add_months("month", 1))}
    )
    bits = F.expr("shiftleft(shiftleft(1L, datediff(stop, first)) - 1, datediff(first, month))")
    return cut.groupBy("aircraft_id", "month").agg(F.bit_or(bits).alias("full"))


def _part_days(intervals: DataFrame) -> DataFrame:
    """Seconds covered on each day by intervals that begin or end within it.

    Of the parts of a day that begin in the same second only the longest counts,
    so a window holds at most 86,400 rows however many events there are.
    """
    start_day, end_day = F.to_date("s"), F.to_date("e")
    second = lambda c: F.timestamp_diff("SECOND", F.to_date(c).cast("timestamp_ntz"), F.col(c))
    part = lambda day, low, high: F.struct(day.alias("day"), low.alias("low"), high.alias("high"))
    whole = F.array(part(start_day, second("s"), second("e")))
    ends = F.array(part(start_day, second("s"), F.lit(86_400).cast("long")), part(end_day, F.lit(0).cast("long"), second("e")))
    parts = intervals.select("aircraft_id", F.inline(F.when(start_day == end_day, whole).otherwise(ends)))
    parts = parts.where("high > low and high - low < 86400").groupBy("aircraft_id", "day", "low").agg(F.max("high").alias("high"))
    before = Window.partitionBy("aircraft_id", "day").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("high") - F.greatest("low", F.coalesce(F.max("high").over(before), F.lit(0))))
    return parts.withColumn("new", new).groupBy("aircraft_id", "day").agg(F.sum("new").alias("seconds"))


def _month_hours(month, as_of: _dt.datetime):
    """Hours of a month, up to as_of."""
    end = F.least(F.add_months(month, 1).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))
    return hours_between(month.cast("timestamp_ntz"), end)


def aircraft_oos_hours(events: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hours out of service per aircraft and month, overlaps counted once.

    Whole days are counted as bits of a month, the rest day by day, so no task
    has to order an aircraft's full history. share divides by the month's
    hours, which end at as_of in its own month.
    """
    intervals = event_intervals(events, as_of)
    full = _full_days(intervals).select("*", F.lit(None).cast("struct<day:int,seconds:bigint>").alias("part"))
    day = F.struct(F.dayofmonth("day").alias("day"), "seconds")
    parts = _part_days(intervals).select("aircraft_id", F.trunc("day", "month").alias("month"), F.lit(0).cast("long").alias("full"), day.alias("part"))
    months = full.unionByName(parts).groupBy("aircraft_id", "month").agg(F.bit_or("full").alias("full"), F.collect_list("part").alias("parts"))
    seconds = F.expr("aggregate(filter(parts, p -> shiftright(full, p.day - 1) % 2 = 0), 0L, (total, p) -> total + p.seconds)")
    hours = months.select("aircraft_id", "month", (F.bit_count("full") * 24 + seconds / 3600).alias("oos_hours"))
    return hours.where("oos_hours > 0").withColumn("share", F.col("oos_hours") / _month_hours(F.col("month"), as_of))


def fleet_availability(events: DataFrame, aircraft: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of fleet hours out of service, per operator and month, quiet months included.

    The fleet is the aircraft table's rows of the stored fleet type, at its
    present size in every month.
    """
    fleet = aircraft.where(F.col("fleet_type") == STORED_FLEET_TYPE).select(F.col("id").alias("aircraft_id"), "operator").distinct()
    first = event_intervals(events, as_of).agg(F.trunc(F.min("s"), "month")).first()[0]
    months = F.sequence(F.lit(first).cast("date"), F.lit(as_of.date().replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    sizes = fleet.groupBy("operator").agg(F.count(F.lit(1)).alias("aircraft")).withColumn("month", F.explode(months))
    hours = aircraft_oos_hours(events, as_of).join(fleet, "aircraft_id").groupBy("operator", "month").agg(F.sum("oos_hours").alias("hours"))
    hours = hours.select(F.col("operator").alias("of"), F.col("month").alias("in"), "hours")
    joined = sizes.join(hours, F.col("operator").eqNullSafe(F.col("of")) & (F.col("month") == F.col("in")), "left")
    fleet_hours = F.col("aircraft") * _month_hours(F.col("month"), as_of)
    out = joined.select("operator", "month", "aircraft", F.coalesce("hours", F.lit(0.0)).alias("oos_hours"), fleet_hours.alias("fleet_hours"))
    return out.withColumn("oos_share", F.when(F.col("fleet_hours") > 0, F.col("oos_hours") / F.col("fleet_hours")))


def _chapter_key(c):
    return strip_leading_zeros(strip_ws(c))


def store_interruption_coverage(events: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Share of stored events with a matching interruption, per operator and month.

    The interruption keys are reduced to distinct (day, tail, chapter) before
    the join, so a tail with many reports adds no fan-out.
    """
    keys = (
        interruptions.where(F.col("problem_type") == "INTER")
        .select(F.col("event_date").alias("k_day"), strip_ws(F.col("registration")).alias("k_reg"),
                _chapter_key(F.col("chapter")).alias("k_chapter"))
        .where(F.col("k_day").isNotNull() & F.col("k_reg").isNotNull() & F.col("k_chapter").isNotNull())
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    e = events.select(
        "operator", "reference_date", F.col("start_date").alias("k_day"),
        strip_ws(F.col("registration")).alias("k_reg"), _chapter_key(F.col("chapter")).alias("k_chapter"),
    )
    flagged = e.join(keys, ["k_day", "k_reg", "k_chapter"], "left")
    return (
        flagged.groupBy("operator", F.trunc("reference_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("hit").isNotNull()).alias("matched_events"))
        .withColumn("rate", F.col("matched_events") / F.col("events"))
    )


STORE_INTERRUPTION_COVERAGE_SQL = """
WITH k AS (
  SELECT DISTINCT event_date AS d, trim(registration) AS r, regexp_replace(trim(chapter), '^0+([0-9])', '\\1') AS c
  FROM interruptions WHERE problem_type = 'INTER'
), e AS (
  SELECT operator, CAST(date_trunc('month', reference_date) AS DATE) AS month,
         EXISTS (SELECT 1 FROM k WHERE k.d = s.start_date AND k.r = trim(s.registration)
                 AND k.c = regexp_replace(trim(s.chapter), '^0+([0-9])', '\\1')) AS hit
  FROM stored_events s
)
SELECT operator, month, COUNT(*) AS events, COUNT(*) FILTER (WHERE hit) AS matched_events,
       COUNT(*) FILTER (WHERE hit) / COUNT(*) AS rate
FROM e GROUP BY 1, 2
"""


def repeat_defects(events: DataFrame, window_hours: float = REPEAT_WINDOW_HOURS) -> DataFrame:
    """Events repeating a defect of the same aircraft and chapter within the window.

    The previous event is the immediate predecessor in (start, id) order. It
    is looked for in stretches of time as long as the window: in the event's
    own stretch, or else at the end of the one before.
    """
    start = start_timestamp(F.col("start_date"), F.col("start_time"))
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("start"))
    base = events.select("id", "aircraft_id", _chapter_key(F.col("chapter")).alias("chapter"), start.alias("start")).where(
        F.col("aircraft_id").isNotNull() & F.col("chapter").isNotNull() & F.col("start").isNotNull()
    ).withColumn("stretch", F.floor(since / (window_hours * 3600)))
    keys, event = ["aircraft_id", "chapter", "stretch"], F.struct("start", "id")
    ends = base.groupBy(*keys).agg(F.max(event).alias("before")).withColumn("stretch", F.col("stretch") + 1)
    own = base.withColumn("own", F.lag(event).over(Window.partitionBy(*keys).orderBy("start", "id")))
    found = own.join(ends, keys, "left").withColumn("previous", F.coalesce("own", "before")).where("previous is not null")
    gap = hours_between(F.col("previous.start"), F.col("start"))
    return found.where(gap <= window_hours).select("id", F.col("previous.id").alias("previous_id"), "aircraft_id", "chapter", gap.alias("hours_since"))


REPEAT_DEFECTS_SQL = """
WITH b AS (
  SELECT id, aircraft_id, regexp_replace(trim(chapter), '^0+([0-9])', '\\1') AS chapter,
         start_date + COALESCE(TRY_CAST(start_time AS TIME), TIME '00:00:00') AS st
  FROM stored_events
  WHERE aircraft_id IS NOT NULL AND chapter IS NOT NULL AND start_date IS NOT NULL
), p AS (
  SELECT *, LAG(id) OVER w AS previous_id, LAG(st) OVER w AS pst
  FROM b WINDOW w AS (PARTITION BY aircraft_id, chapter ORDER BY st, id)
)
SELECT id, previous_id, aircraft_id, chapter, date_diff('second', pst, st) / 3600.0 AS hours_since
FROM p WHERE previous_id IS NOT NULL AND date_diff('second', pst, st) / 3600.0 <= 240
"""


def open_events(events: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Events without release that started at or before as_of, with hours open."""
    start = start_timestamp(F.col("start_date"), F.col("start_time"))
    cap = F.lit(as_of).cast("timestamp_ntz")
    return (
        events.where(F.col("release_date").isNull() & F.col("start_date").isNotNull())
        .select("id", "aircraft_id", "registration", start.alias("start_ts"))
        .where(F.col("start_ts") <= cap)
        .withColumn("hours_open", hours_between(F.col("start_ts"), cap))
    )


OPEN_EVENTS_SQL = """
SELECT id, aircraft_id, registration,
       start_date + COALESCE(TRY_CAST(start_time AS TIME), TIME '00:00:00') AS start_ts,
       date_diff('second', start_date + COALESCE(TRY_CAST(start_time AS TIME), TIME '00:00:00'),
                 TIMESTAMP '2027-01-01 00:00:00') / 3600.0 AS hours_open
FROM stored_events
WHERE release_date IS NULL AND start_date IS NOT NULL
  AND start_date + COALESCE(TRY_CAST(start_time AS TIME), TIME '00:00:00') <= TIMESTAMP '2027-01-01 00:00:00'
"""


def top_fail_codes(links: DataFrame, events: DataFrame, fail_codes: DataFrame, top: int = TOP_CODES) -> DataFrame:
    """The fail codes linked to the most stored events, per chapter.

    Distinct (code, event) pairs are formed before counting, so a popular
    code's repeated links are combined where they are read.
    """
    pairs = (
        links.where(F.col("relation") == "fail_code")
        .select("code_id", "event_id")
        .join(events.select(F.col("id").alias("event_id")), "event_id", "left_semi")
        .distinct()
    )
    counts = pairs.groupBy("code_id").agg(F.count(F.lit(1)).alias("events"))
    named = counts.join(fail_codes.select(F.col("id").alias("code_id"), F.col("name").alias("fail_code_name")),
                        "code_id", "inner").withColumn("chapter", F.substring("fail_code_name", 1, 2))
    w = Window.partitionBy("chapter").orderBy(F.col("events").desc(), F.col("fail_code_name").asc())
    return named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "chapter", "rank", "fail_code_name", "events"
    )


TOP_FAIL_CODES_SQL = """
WITH p AS (
  SELECT DISTINCT l.code_id, l.event_id FROM event_code_links l
  WHERE l.relation = 'fail_code' AND l.event_id IN (SELECT id FROM stored_events)
), c AS (
  SELECT f.name AS fail_code_name, substr(f.name, 1, 2) AS chapter, COUNT(*) AS events
  FROM p JOIN fail_codes f ON f.id = p.code_id GROUP BY f.id, f.name
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY chapter ORDER BY events DESC, fail_code_name) AS rank FROM c
)
SELECT chapter, CAST(rank AS INTEGER) AS rank, fail_code_name, events FROM r WHERE rank <= 10
"""


def supplier_downtime(links: DataFrame, events: DataFrame, root_codes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct events and their downtime per supplier of the linked root codes."""
    pairs = (
        links.where(F.col("relation") == "root_code")
        .join(root_codes.select(F.col("id").alias("code_id"), "supplier_id"), "code_id", "inner")
        .select("supplier_id", "event_id")
        .distinct()
    )
    with_hours = pairs.join(events.select(F.col("id").alias("event_id"), "downtime_hours"), "event_id", "inner")
    totals = with_hours.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("downtime_hours").alias("downtime_hours")
    )
    names = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return totals.join(names, "supplier_id", "left").select("supplier_id", "supplier_name", "events", "downtime_hours")


SUPPLIER_DOWNTIME_SQL = """
WITH p AS (
  SELECT DISTINCT r.supplier_id, l.event_id FROM event_code_links l JOIN root_codes r ON r.id = l.code_id
  WHERE l.relation = 'root_code'
)
SELECT p.supplier_id, s.name AS supplier_name, COUNT(*) AS events, SUM(e.downtime_hours) AS downtime_hours
FROM p JOIN stored_events e ON e.id = p.event_id
LEFT JOIN component_suppliers s ON s.id = p.supplier_id
GROUP BY p.supplier_id, s.name
"""


def downtime_by_chapter(events: DataFrame) -> DataFrame:
    """Events, summed and mean downtime per operator, chapter and start year."""
    return (
        events.where(F.col("start_date").isNotNull())
        .groupBy("operator", strip_leading_zeros(F.col("chapter")).alias("chapter"),
                 F.year("start_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("downtime_hours").alias("downtime_hours"),
             F.avg("downtime_hours").alias("mean_hours"))
    )


DOWNTIME_BY_CHAPTER_SQL = """
SELECT operator, regexp_replace(chapter, '^0+([0-9])', '\\1') AS chapter, CAST(year(start_date) AS INTEGER) AS year,
       COUNT(*) AS events, SUM(downtime_hours) AS downtime_hours, AVG(downtime_hours) AS mean_hours
FROM stored_events WHERE start_date IS NOT NULL GROUP BY 1, 2, 3
"""


def chapter_alerts(events: DataFrame, history: int = 12, factor: float = 2.0) -> DataFrame:
    """Months with unusually many events of an operator on one chapter.

    A month is listed if its events exceed the mean of the `history` months
    before it by more than `factor` standard deviations. Months without events
    count as zero. The first `history` months of the table are not judged.
    """
    month = F.trunc("start_date", "month")
    dated = events.where("chapter is not null and start_date is not null")
    counts = dated.groupBy("operator", strip_leading_zeros(F.col("chapter")).alias("chapter"), month.alias("month")).agg(F.count(F.lit(1)).alias("events"))
    counts = counts.withColumn("number", F.year("month") * 12 + F.month("month"))
    first = dated.agg(F.min(F.year(month) * 12 + F.month(month))).first()[0]
    before = Window.partitionBy("operator", "chapter").orderBy("number").rangeBetween(-history, -1)
    total, squares = (F.coalesce(F.sum(value).over(before), F.lit(0)) for value in (F.col("events"), F.col("events") * F.col("events")))
    judged = counts.select("*", total.alias("total"), squares.alias("squares")).where(F.col("number") >= F.lit(first) + history)
    # With whole numbers under the root, equal counts deviate by exactly zero.
    deviation = F.sqrt((history * F.col("squares") - F.col("total") * F.col("total")).cast("double")) / history
    mean = F.col("total") / history
    alerts = judged.select("operator", "chapter", "month", "events", mean.alias("mean_events"), (mean + factor * deviation).alias("alert_limit"))
    return alerts.where("events > alert_limit + 0.000001")


CHAPTER_ALERTS_SQL = """
WITH e AS (
  SELECT operator, regexp_replace(chapter, '^0+([0-9])', '\\1') AS chapter, CAST(date_trunc('month', start_date) AS DATE) AS month
  FROM stored_events WHERE chapter IS NOT NULL AND start_date IS NOT NULL
), m AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM e
), c AS (
  SELECT g.operator, g.chapter, m.month, count(e.month) AS events
  FROM (SELECT DISTINCT operator, chapter FROM e) g CROSS JOIN m
  LEFT JOIN e ON e.operator IS NOT DISTINCT FROM g.operator AND e.chapter = g.chapter AND e.month = m.month
  GROUP BY ALL
), w AS (
  SELECT *, avg(events) OVER p AS mean_events, avg(events) OVER p + 2 * stddev_pop(events) OVER p AS alert_limit, count(*) OVER p AS months
  FROM c WINDOW p AS (PARTITION BY operator, chapter ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT operator, chapter, month, events, mean_events, alert_limit FROM w WHERE months = 12 AND events > alert_limit + 0.000001
"""


def orphan_links(links: DataFrame, events: DataFrame, fail_codes: DataFrame, root_codes: DataFrame) -> DataFrame:
    """Links pointing at a missing event, or at a code missing for their relation."""
    ev = events.select(F.col("id").alias("event_id"), F.lit(True).alias("has_event"))
    codes = fail_codes.select(F.lit("fail_code").alias("relation"), F.col("id").alias("code_id")).unionByName(
        root_codes.select(F.lit("root_code").alias("relation"), F.col("id").alias("code_id"))
    ).withColumn("has_code", F.lit(True))
    j = links.join(ev, "event_id", "left").join(codes, ["relation", "code_id"], "left")
    problem = F.when(F.col("has_event").isNull(), F.lit("missing_event")).when(
        F.col("has_code").isNull(), F.lit("missing_code")
    )
    return j.select("id", "event_id", "code_id", "relation", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


ORPHAN_LINKS_SQL = """
SELECT l.id, l.event_id, l.code_id, l.relation,
       CASE WHEN e.id IS NULL THEN 'missing_event' ELSE 'missing_code' END AS problem
FROM event_code_links l
LEFT JOIN stored_events e ON e.id = l.event_id
LEFT JOIN (SELECT 'fail_code' AS relation, id FROM fail_codes UNION ALL SELECT 'root_code', id FROM root_codes) c
  ON c.relation = l.relation AND c.id = l.code_id
WHERE e.id IS NULL OR c.id IS NULL
"""


def approx_distinct_tails(interruptions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registrations per operator and event month (HyperLogLog++)."""
    return (
        interruptions.where(F.col("event_date").isNotNull())
        .groupBy("operator_name", F.trunc("event_date", "month").alias("month"))
        .agg(F.approx_count_distinct(strip_ws(F.col("registration")), rsd).cast("double").alias("tails"))
    )


def approx_downtime_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of downtime hours per operator."""
    q = F.percentile_approx("downtime_hours", [0.5, 0.9, 0.99], accuracy)
    return events.groupBy("operator").agg(F.count("downtime_hours").alias("n"), q.alias("q")).select(
        "operator", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
