"""Airline feed specifications and the rows they contribute.

Each feed is described declaratively: which sheet holds its events, which
columns it must have, how its dates are written and which cell feeds each
canonical field. `feed_rows` turns a feed's data rows into canonical rows
before enrichment; the normalizers in `groundtime.plans.normalize` add the
interruption and pilot-report links.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundtime.functions.dates import date_part, day_and_clock, duration_hours, month_from_path, parse_day, time_part
from groundtime.functions.text import (
    chapter_number,
    clean_key,
    clean_work_order,
    first_non_blank,
    registration_with_prefix,
    strip_station_suffix,
    strip_ws,
    text_to_html,
)
from groundtime.session import materialize
from groundtime.sources.listing import feed_of, route_by_path
from groundtime.sources.sheets import SHEET_KEY, cell, cells_of, data_rows, repair_klm_pilot_header, sheet_headers


@dataclass(frozen=True)
class SheetCheck:
    """A sheet a feed file must contain, with the columns it must name."""

    label: str
    required: tuple[str, ...]
    sheet_name: str | None = None
    sheet_idx: int | None = None


@dataclass(frozen=True)
class FeedSpec:
    """How one airline writes its out-of-service sheet.

    A feed that a caller adds also has a `marker`, the text that its file paths
    contain. `converters` change the cells of a source column, and `row_filter`
    picks rows, given a function from a column name to its converted cells;
    both come before every other rule. All columns read must be among those
    that the sheets require.
    """

    feed: str
    event_sheet: SheetCheck
    layout: str
    registration: str
    start: tuple[str, str | None]
    release: tuple[str, str | None]
    prefix: str | None = None
    duration: str | None = None
    mapped: dict[str, str] = field(default_factory=dict)
    pilot_sheet: SheetCheck | None = None
    marker: str | None = None
    converters: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    row_filter: Callable[[Callable[[str], Column]], Column] | None = None

    @property
    def sheets(self) -> list[SheetCheck]:
        return [s for s in (self.event_sheet, self.pilot_sheet) if s is not None]


AZUL = FeedSpec(
    feed="azul",
    event_sheet=SheetCheck(
        "OOS",
        ("ac", "status", "inicio", "termino", "time_duration", "station", "defect", "chapter",
         "defect_description", "resolution_description"),
        sheet_name="OOS",
    ),
    layout="y/M/d",
    registration="ac",
    start=("inicio", None),
    release=("termino", None),
    duration="time_duration",
    mapped={"station": "station", "chapter": "chapter", "log_number": "defect", "record_type": "status",
            "event_description": "defect_description", "action_description": "resolution_description"},
    pilot_sheet=SheetCheck(
        "LOGBOOKS",
        ("ac", "ata", "reported date", "defect_description", "resolution_description"),
        sheet_name="LOGBOOKS",
    ),
)

WIDEROE = FeedSpec(
    feed="wideroe",
    event_sheet=SheetCheck(
        "Sheet1",
        ("aircraft", "oos_start_date_and_time", "oos_end_date_and_time", "workordernumber",
         "oos_total_hrs_downtime", "workorder_ata", "ops_code", "workorder_desc_text",
         "workorder_action_text", "event_header", "flightnumber", "station"),
        sheet_idx=0,
    ),
    layout="d/M/y",
    registration="aircraft",
    prefix="LN-",
    start=("oos_start_date_and_time", None),
    release=("oos_end_date_and_time", None),
    duration="oos_total_hrs_downtime",
    mapped={"station": "station", "chapter": "workorder_ata", "record_type": "ops_code",
            "event_description": "workorder_desc_text", "action_description": "workorder_action_text",
            "header": "event_header", "flight_number": "flightnumber"},
)

HELVETIC = FeedSpec(
    feed="helvetic",
    event_sheet=SheetCheck(
        "Export",
        ("event a/c", "workorder text", "header", "workorder action", "description", "occurrence date",
         "occurrence time", "ready date", "ready time", "workorder number", "repair station", "ata chapter",
         "event flight number"),
        sheet_idx=0,
    ),
    layout="y/M/d",
    registration="event a/c",
    prefix="HB-",
    start=("occurrence date", "occurrence time"),
    release=("ready date", "ready time"),
    mapped={"station": "repair station", "chapter": "ata chapter", "header": "header",
            "flight_number": "event flight number"},
)

ASTANA = FeedSpec(
    feed="astana",
    event_sheet=SheetCheck(
        "AOG",
        ("a/c", "start date", "start time(utc)", "finish date", "finish time(utc)", "aog time", "station",
         "defect", "rectification action", "category", "contrib (%)", "comments"),
        sheet_idx=0,
    ),
    layout="d/M/y",
    registration="a/c",
    start=("start date", "start time(utc)"),
    release=("finish date", "finish time(utc)"),
    duration="aog time",
    mapped={"station": "station", "event_description": "defect", "action_description": "rectification action"},
)

KLM = FeedSpec(
    feed="klm",
    event_sheet=SheetCheck(
        "OOS",
        ("a/c", "ac type", "type", "ata", "remarks", "start date", "start time", "end date", "end time",
         "delta", "out station"),
        sheet_name="OOS",
    ),
    layout="d-M-y",
    registration="a/c",
    prefix="PH-",
    start=("start date", "start time"),
    release=("end date", "end time"),
    duration="delta",
    mapped={"station": "out station", "chapter": "ata"},
    pilot_sheet=SheetCheck(
        "PIREP",
        ("report date", "aircraft registration", "report type", "ata", "cause text", "fix text"),
        sheet_idx=5,
    ),
)

BELAVIA = FeedSpec(
    feed="belavia",
    event_sheet=SheetCheck(
        "OUT-OF-SERVICE",
        ("aircraft registration number", "out of service type", "aircraft removed from service date",
         "out of service time", "maintenance released date", "maintenance released time",
         "airline ata system code (discrepancy/symptom)", "oos event text", "oos event corrective action text",
         "aircraft out of service station"),
        sheet_name="OUT-OF-SERVICE",
    ),
    layout="d/M/y",
    registration="aircraft registration number",
    prefix="EW-",
    start=("aircraft removed from service date", "out of service time"),
    release=("maintenance released date", "maintenance released time"),
    mapped={"station": "aircraft out of service station", "chapter": "airline ata system code (discrepancy/symptom)",
            "event_description": "oos event text", "action_description": "oos event corrective action text"},
)

FEEDS = {s.feed: s for s in (AZUL, WIDEROE, HELVETIC, ASTANA, KLM, BELAVIA)}

# Fleet the KLM feed is read for, and the fleet type stored events belong to.
KLM_AIRCRAFT_TYPE = "E195E2"
STORED_FLEET_TYPE = "E-JET E2"
UNSCHEDULED = "U"

# Canonical event columns produced by every normalizer, in order.
CANONICAL_COLUMNS = [
    "feed", "source_file", "row_idx", "reference_month", "registration", "start_date", "start_time",
    "release_date", "release_time", "downtime_hours", "station", "chapter", "log_number", "record_type",
    "event_description", "action_description", "problem_id", "header", "flight_number",
]
BREAKDOWN_COLUMNS = ["comments", "other_pct", "parts_pct", "manufacturer_pct", "customer_pct", "troubleshooting_pct"]

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("reference_month", T.DateType()),
        T.StructField("registration", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("release_time", T.StringType()),
        T.StructField("downtime_hours", T.DoubleType()),
        T.StructField("station", T.StringType()),
        T.StructField("chapter", T.StringType()),
        T.StructField("log_number", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("action_description", T.StringType()),
        T.StructField("problem_id", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("flight_number", T.StringType()),
    ]
)


class FeedInputs:
    """The shared inputs of feed work: routed files, their grids and headers.

    Only the grids of the chosen files and feeds are read. The grid gets the
    KLM pilot-header repair once, and headers are computed once per plan; every
    feed reads the same lazily built frames. `added` are feeds of the caller's
    own; they take files that no built-in feed claims.
    """

    def __init__(self, listing: DataFrame, cells: DataFrame, files: DataFrame | None = None,
                 feeds: list[str] | None = None, added: tuple[FeedSpec, ...] = ()):
        self.markers = [(spec.marker, spec.feed) for spec in added]
        routed = route_by_path(listing, self.markers)
        if files is not None:
            routed = routed.join(files.select("path"), "path", "left_semi")
        self.specs = {f: FEEDS[f] for f in (FEEDS if feeds is None else feeds)} | {s.feed: s for s in added}
        self.feeds = list(self.specs)
        if feeds is not None:
            routed = routed.where(F.col("feed").isin(*self.feeds))
        self.routed = routed
        read = routed.where(F.col("feed").isNotNull()).select(F.col("path").alias("source_file"))
        self.grid = repair_klm_pilot_header(cells_of(cells, read).join(read, "source_file", "left_semi"))
        self._headers: DataFrame | None = None
        self._problems: DataFrame | None = None
        self._feed_rows: DataFrame | None = None

    @property
    def headers(self) -> DataFrame:
        """One row per sheet with a header, written once for every later use."""
        if self._headers is None:
            self._headers = materialize(sheet_headers(self.grid), "headers")
        return self._headers

    @property
    def spark(self) -> SparkSession:
        return self.routed.sparkSession

    def files_of(self, feed: str) -> DataFrame:
        return self.routed.where(F.col("feed") == feed).select(F.col("path").alias("source_file"))

    def problems(self) -> DataFrame:
        if self._problems is None:
            self._problems = materialize(check_required_columns(self.routed, self.headers, self.specs), "problems")
        return self._problems

    def _passing_all(self) -> DataFrame:
        files = self.routed.where(F.col("feed").isNotNull()).select(F.col("path").alias("source_file"), "feed")
        return files.join(self.problems().select("source_file"), "source_file", "left_anti")

    def passing_files(self, feed: str) -> DataFrame:
        """Files of a feed with no missing sheet, header or column."""
        return self._passing_all().where(F.col("feed") == feed).select("source_file")

    def sheet_rows(self, feed: str, sheet: SheetCheck, only_passing: bool = True) -> DataFrame:
        """Data rows of one sheet of the feed's files."""
        if only_passing:
            rows = self.feed_sheet_rows().where(F.col("feed") == feed).where(_sheet_match(sheet)).drop("feed")
            return rows.withColumn("names", _names(sheet))
        rows = self.grid.where(_sheet_match(sheet)).join(self.files_of(feed), "source_file", "left_semi")
        return data_rows(rows, self.headers)

    def feed_sheet_rows(self) -> DataFrame:
        """Data rows of every feed's event and pilot sheets in passing files.

        One pass over the grid selects the sheets each file's feed reads (the
        feed follows from the path, so no join is needed to pick sheets) and
        keeps passing files. The result is written once, with only the cells
        that the feed requires, in that order, and every feed reads its part.
        """
        if self._feed_rows is None:
            feed = feed_of(F.col("source_file"), self.markers)
            columns = F.coalesce(*(
                F.when((feed == spec.feed) & _sheet_match(sheet), _names(sheet))
                for spec in self.specs.values() for sheet in spec.sheets
            ))
            passing = self._passing_all().select("source_file")
            rows = data_rows(self.grid.where(columns.isNotNull()).join(passing, "source_file", "left_semi"), self.headers)
            cells = F.transform(columns, cell).alias("cells")
            self._feed_rows = materialize(rows.select(*SHEET_KEY, "sheet", "row_idx", cells, feed.alias("feed")), "feed-rows")
        return self._feed_rows


def _sheet_match(sheet: SheetCheck) -> Column:
    if sheet.sheet_name is not None:
        return F.col("sheet") == sheet.sheet_name
    return F.col("sheet_idx") == sheet.sheet_idx


def _names(sheet: SheetCheck) -> Column:
    return F.array(*(F.lit(name) for name in sheet.required))


def _check_table(spark: SparkSession, specs: dict[str, FeedSpec]) -> DataFrame:
    rows = [
        (spec.feed, check.label, check.sheet_name, check.sheet_idx, list(check.required))
        for spec in specs.values() for check in spec.sheets
    ]
    schema = "feed string, label string, want_name string, want_idx int, required array<string>"
    return spark.createDataFrame(rows, schema)


def check_required_columns(routed: DataFrame, headers: DataFrame, specs: dict[str, FeedSpec] = FEEDS) -> DataFrame:
    """One row per routed file, checked sheet and problem.

    'no header' when the sheet is absent or has no header row, else one
    'missing column' row per required name absent from the header. The check
    table has one row per feed sheet, so joining it is a broadcast of a fixed,
    tiny table.
    """
    spark = routed.sparkSession
    checks = routed.where(F.col("feed").isNotNull()).select(F.col("path").alias("source_file"), "feed").join(
        F.broadcast(_check_table(spark, specs)), "feed"
    )
    sheets = headers.select("source_file", "sheet_idx", "sheet")
    by_name = checks.where(F.col("want_name").isNotNull()).join(
        sheets, (checks["source_file"] == sheets["source_file"]) & (checks["want_name"] == sheets["sheet"]), "left"
    ).select(checks["*"], sheets["sheet_idx"], sheets["sheet"])
    by_idx = checks.where(F.col("want_idx").isNotNull()).join(
        sheets, (checks["source_file"] == sheets["source_file"]) & (checks["want_idx"] == sheets["sheet_idx"]), "left"
    ).select(checks["*"], sheets["sheet_idx"], sheets["sheet"])
    found = by_name.unionByName(by_idx).join(headers.drop("sheet"), SHEET_KEY, "left")
    sheet = F.coalesce(F.col("sheet"), F.col("label"))
    no_header = found.where(F.col("header_row_idx").isNull()).select(
        "source_file", "feed", sheet.alias("sheet"), F.lit("no header").alias("problem"),
        F.lit(None).cast("string").alias("missing_column"),
    )
    missing = found.where(F.col("header_row_idx").isNotNull()).select(
        "source_file", "feed", sheet.alias("sheet"), F.lit("missing column").alias("problem"),
        F.explode(F.array_except("required", F.filter("names", lambda n: n.isNotNull()))).alias("missing_column"),
    )
    return no_header.unionByName(missing)


def first_problem(problems: DataFrame) -> DataFrame:
    """Each failing file's reject message: its first problem by sheet, then column."""
    first = problems.groupBy("source_file").agg(
        F.min(F.struct("sheet", F.coalesce("missing_column", F.lit("")).alias("m"), "problem",
                       "missing_column")).alias("p")
    )
    msg = F.when(
        F.col("p.missing_column").isNotNull(), F.concat(F.col("p.problem"), F.lit(": "), F.col("p.missing_column"))
    ).otherwise(F.col("p.problem"))
    return first.select("source_file", msg.alias("error"))


def _cell_columns(spec: FeedSpec) -> list[str]:
    names = [spec.registration, spec.start[0], spec.release[0]]
    names += [n for n in (spec.start[1], spec.release[1], spec.duration) if n]
    names += list(spec.mapped.values())
    return list(dict.fromkeys(names))


def _raw(name: str | None) -> Column:
    return F.col(f"`c:{name}`") if name else F.lit(None).cast("string")


def feed_rows(inputs: FeedInputs, spec: FeedSpec, apply_filters: bool = True) -> DataFrame:
    """Canonical rows of one feed before enrichment, with timestamps kept.

    Without `apply_filters` the feed's row filters (fleet, event type, short
    registrations) are skipped, which gives every row with a registration.
    Cells are looked up once in their own projection, so each parsing rule
    reads a plain column.
    """
    rows = inputs.sheet_rows(spec.feed, spec.event_sheet)
    value = lambda name: spec.converters.get(name, lambda c: c)(cell(name))
    if spec.row_filter is not None:
        rows = rows.where(spec.row_filter(value))
    rows = rows.select(
        "source_file", "sheet_idx", "row_idx", "cells", "names",
        *[value(n).alias(f"c:{n}") for n in _cell_columns(spec)],
    )
    reg = _raw(spec.registration)
    registration = registration_with_prefix(reg, spec.prefix) if spec.prefix else clean_key(reg)
    mapped = {k: _raw(v) for k, v in spec.mapped.items()}

    def text(canonical_name: str) -> Column:
        return mapped.get(canonical_name, F.lit(None).cast("string"))

    station = clean_key(text("station"))
    if spec.feed == "azul":
        station = strip_station_suffix(station)
    out = rows.select(
        F.lit(spec.feed).alias("feed"),
        "source_file",
        "sheet_idx",
        "row_idx",
        month_from_path(F.col("source_file")).alias("reference_month"),
        reg.alias("raw_registration"),
        registration.alias("registration"),
        date_part(_raw(spec.start[0])).alias("start_text"),
        date_part(_raw(spec.release[0])).alias("release_text"),
        *[(_raw(clock) if clock else time_part(_raw(day))).alias(f"{name}_clock")
          for name, (day, clock) in (("start", spec.start), ("release", spec.release))],
        _raw(spec.duration).alias("raw_duration"),
        strip_ws(_raw(spec.duration)).alias("duration_text"),
        station.alias("station"),
        chapter_number(text("chapter")).alias("chapter"),
        clean_key(text("log_number")).alias("log_number"),
        text("record_type").alias("record_type"),
        text("event_description").alias("event_description"),
        text("action_description").alias("action_description"),
        text("header").alias("header"),
        clean_key(text("flight_number")).alias("flight_number"),
        "cells",
        "names",
    ).where(F.col("registration").isNotNull())
    # Trimmed and split texts are columns of their own, as the rules that follow read them many times.
    out = out.withColumns(
        {f"{name}_ts": day_and_clock(parse_day(F.col(f"{name}_text"), spec.layout), F.col(f"{name}_clock")) for name in ("start", "release")}
    )
    out = out.withColumn("downtime_hours", duration_hours(F.col("duration_text"), F.col("start_ts"), F.col("release_ts")))
    return _feed_specific(out, spec, apply_filters).drop("cells", "names", "start_clock", "release_clock", "duration_text")


def _feed_specific(rows: DataFrame, spec: FeedSpec, apply_filters: bool) -> DataFrame:
    if spec.feed == "wideroe":
        if apply_filters:
            rows = rows.where(F.length("registration") >= 4)
        return rows.withColumn("log_number", clean_work_order(cell("workordernumber")))
    if spec.feed == "helvetic":
        return rows.withColumns(
            {
                "log_number": clean_work_order(cell("workorder number")),
                "event_description": first_non_blank(cell("workorder text"), cell("header")),
                "action_description": first_non_blank(cell("workorder action"), cell("description")),
            }
        )
    if spec.feed == "klm":
        if apply_filters:
            rows = rows.where(clean_key(cell("ac type")) == KLM_AIRCRAFT_TYPE)
        kind, remarks = F.coalesce(cell("type"), F.lit("")), F.coalesce(cell("remarks"), F.lit(""))
        return rows.withColumn("event_description", F.concat(F.lit("(**TYPE**: "), kind, F.lit(")\n\n"), remarks))
    if spec.feed == "belavia" and apply_filters:
        return rows.where(clean_key(cell("out of service type")) == UNSCHEDULED)
    return rows


def canonical(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Final canonical projection: dates and clock text, HTML descriptions."""
    cols = {
        "start_date": F.to_date("start_ts"),
        "start_time": F.date_format("start_ts", "HH:mm:ss"),
        "release_date": F.to_date("release_ts"),
        "release_time": F.date_format("release_ts", "HH:mm:ss"),
        "event_description": text_to_html(F.col("event_description")),
        "action_description": text_to_html(F.col("action_description")),
    }
    if "problem_id" not in df.columns:
        cols["problem_id"] = F.lit(None).cast("string")
    out = df.withColumns(cols)
    return out.select(*CANONICAL_COLUMNS, *(extra or []))
