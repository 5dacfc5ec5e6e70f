"""Date, time and duration expressions for feed cells and file paths.

Feeds write dates in their own layouts and durations as decimals, clock text or
spreadsheet date-times. Each helper returns a Column of built-in expressions;
unreadable input gives null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundtime.functions.text import strip_ws

ISO_DAY = "yyyy-MM-dd"

# Clock text: the first H:m or H:m:s with one or two digits per part.
_CLOCK = r"(?<!\d)(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?(?!\d)"
_TIME_OF_DAY = r"^([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?$"
_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
_DURATION_CLOCK = r"^(\d+):(\d+)(?::(\d+))?$"
_DURATION_STAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def date_part(cell: Column) -> Column:
    """Trimmed cell up to the first space."""
    return F.split(strip_ws(cell), " ", 2).getItem(0)


def time_part(cell: Column) -> Column:
    """Trimmed cell after the first space, null when there is none."""
    parts = F.split(strip_ws(cell), " ", 2)
    return F.get(parts, 1)


def parse_day(text: Column, layout: str) -> Column:
    """Date in the feed's own layout or ISO; null when neither fits.

    A text without a layout's separator is not tried: a failed attempt costs
    far more than a successful one.
    """
    def tried(form: str) -> Column:
        separators = [sign for sign in "/-." if sign in form and "[" not in form]
        return F.when(text.contains(separators[0]), F.try_to_date(text, form)) if separators else F.try_to_date(text, form)

    return F.coalesce(tried(layout), tried(ISO_DAY))


def clock_seconds(text: Column) -> Column:
    """Seconds after midnight of the first valid clock time in the text, else null."""
    clock = F.regexp_extract(text, _CLOCK, 0)
    parts = F.split(clock, ":")
    seconds = F.coalesce(F.get(parts, 2).cast("int"), F.lit(0))
    return F.when(clock.rlike(_TIME_OF_DAY), parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + seconds)


def day_and_clock(day: Column, clock_text: Column) -> Column:
    """Timestamp of a day plus a clock text; no readable clock means midnight."""
    secs = F.coalesce(clock_seconds(clock_text), F.lit(0))
    return F.timestamp_add("SECOND", secs, day.cast("timestamp_ntz"))


def combine_date_time(date_cell: Column, time_cell: Column | None, layout: str) -> Column:
    """Timestamp from a date cell and a time cell of one feed layout.

    With no separate time cell the date cell is a combined date-time and its
    clock comes from the text after the first space.
    """
    day = parse_day(date_part(date_cell), layout)
    clock_text = time_part(date_cell) if time_cell is None else time_cell
    return day_and_clock(day, clock_text)


def hours_between(start: Column, end: Column) -> Column:
    """End minus start in hours; may be negative."""
    return F.timestamp_diff("SECOND", start, end) / F.lit(3600.0)


def parse_duration(raw: Column, start_ts: Column, release_ts: Column) -> Column:
    """Reported downtime in hours.

    First rule that fits the trimmed text: blank gives release minus start; a
    decimal is hours; a spreadsheet date-time 'yyyy-MM-dd HH:mm:ss' counts
    (month-1)*744 + day*24 + hour + minute/60; 'H:M[:S]' gives H + M/60;
    anything else is null.
    """
    return duration_hours(strip_ws(raw), start_ts, release_ts)


def duration_hours(t: Column, start_ts: Column, release_ts: Column) -> Column:
    """`parse_duration` of a text that is trimmed already."""
    stamp_ok = t.rlike(_DURATION_STAMP) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    stamp_hours = (
        (F.regexp_extract(t, _DURATION_STAMP, 2).cast("int") - 1) * 744
        + F.regexp_extract(t, _DURATION_STAMP, 3).cast("int") * 24
        + F.regexp_extract(t, _DURATION_STAMP, 4).cast("int")
        + F.regexp_extract(t, _DURATION_STAMP, 5).cast("int") / F.lit(60.0)
    )
    clock_hours = F.regexp_extract(t, _DURATION_CLOCK, 1).cast("double") + F.regexp_extract(
        t, _DURATION_CLOCK, 2
    ).cast("double") / F.lit(60.0)
    return (
        F.when(t.isNull() | (t == ""), hours_between(start_ts, release_ts))
        .when(t.rlike(_DECIMAL), t.cast("double"))
        .when(stamp_ok, stamp_hours.cast("double"))
        .when(t.rlike(_DURATION_CLOCK), clock_hours)
    )


def month_from_path(path: Column) -> Column:
    """First day of the month named by the path's numeric folders.

    Among all-digit segments, the last one in 1..12 is the month and the last
    in 2001..2199 the year; null when either is missing.
    """
    segs = F.split(path, "/")
    numeric = F.filter(segs, lambda s: s.rlike(r"^[0-9]{1,9}$"))
    months = F.filter(numeric, lambda s: s.cast("int").between(1, 12))
    years = F.filter(numeric, lambda s: s.cast("int").between(2001, 2199))
    month = F.try_element_at(months, F.lit(-1)).cast("int")
    year = F.try_element_at(years, F.lit(-1)).cast("int")
    return F.when(month.isNotNull() & year.isNotNull(), F.make_date(year, month, F.lit(1)))


def parse_review_date(text: Column) -> Column:
    """Review-sheet date: 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'dd/MM/yyyy'."""
    return F.coalesce(
        F.try_to_date(text, "yyyy-MM-dd"),
        F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        F.try_to_date(text, "dd/MM/yyyy"),
    )


def start_timestamp(day: Column, time_text: Column) -> Column:
    """Stored event start: its date plus its 'HH:mm:ss' text, midnight when unreadable."""
    return day_and_clock(day, time_text)
