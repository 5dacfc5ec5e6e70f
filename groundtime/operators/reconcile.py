"""Reconciling an edited review sheet with the event store.

The sheet is the wide export (one row per event x fail code x root code x
part removal) after a person edited it. Every function here is a join or an
aggregation keyed by event id, code name or removal name; first-row rules
use min_by with a (sheet_file, row_idx) ordering so they combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.functions.dates import parse_review_date
from groundtime.functions.text import (
    html_to_text,
    null_placeholder_part,
    null_sentinel,
    pad_chapter,
    parse_flag,
    strip_ws,
)
from groundtime.operators.store import hashed_id

REVIEW_COLUMNS = [
    "id", "name", "problem_id", "flight_number", "log_number", "registration", "operator", "start_date",
    "start_time", "release_date", "release_time", "header", "event_description", "action_description",
    "fail_code_name", "chargeable", "exclusion_code", "root_code_name", "root_code_chapter",
    "root_code_supplier_name", "solution_description", "solution_release_date", "issue_status",
    "dispatched_deferred", "ticket_ref_1", "ticket_ref_2", "ticket_ref_3", "ticket_ref_4", "maintenance_message",
    "component_serial", "component_part", "support_comments", "troubleshooting_status", "troubleshooting_category",
    "engineering_comments", "return_to_service_comments", "meeting_comments", "part_removal_name",
    "part_removal_part_on", "part_removal_serial_off", "part_removal_serial_on", "part_removal_pool",
    "part_removal_spares_list", "component_status", "component_category", "materials_comments", "quality_status",
    "quality_classification", "quality_comments", "corrective_document",
]
DATE_COLUMNS = ["start_date", "release_date", "solution_release_date"]
FLAG_COLUMNS = ["chargeable", "part_removal_pool", "part_removal_spares_list"]
RICH_TEXT_COLUMNS = [
    "header", "event_description", "action_description", "solution_description", "support_comments",
    "troubleshooting_status", "engineering_comments", "return_to_service_comments", "meeting_comments",
    "materials_comments", "quality_comments",
]
# Event columns a review may change; id, name, registration and operator are
# the store's own.
UPDATABLE_COLUMNS = [
    "problem_id", "flight_number", "log_number", "start_date", "start_time", "release_date", "release_time",
    "header", "event_description", "action_description", "chargeable", "exclusion_code", "solution_description",
    "solution_release_date", "issue_status", "dispatched_deferred", "ticket_ref_1", "ticket_ref_2", "ticket_ref_3",
    "ticket_ref_4", "maintenance_message", "component_serial", "component_part", "support_comments",
    "troubleshooting_status", "troubleshooting_category", "engineering_comments", "return_to_service_comments",
    "meeting_comments", "component_status", "component_category", "materials_comments", "quality_status",
    "quality_classification", "quality_comments", "corrective_document",
]
FAIL, ROOT = "fail_code", "root_code"


def sheet_order() -> Column:
    """Ordering of sheet rows: by sheet file, then row index."""
    return F.struct("sheet_file", "row_idx")


def scan_review_sheet(review: DataFrame) -> DataFrame:
    """Typed sheet: three dates, three flags, id as event_id, supplier as supplier_name."""
    typed = {c: parse_review_date(F.col(c)) for c in DATE_COLUMNS}
    typed.update({c: parse_flag(F.col(c)) for c in FLAG_COLUMNS})
    out = review.withColumns(typed).withColumnsRenamed({"id": "event_id", "root_code_supplier_name": "supplier_name"})
    rest = [c for c in REVIEW_COLUMNS if c not in ("id", "root_code_supplier_name")]
    return out.select("sheet_file", "row_idx", "event_id", "supplier_name", *rest)


def _supplied(c: Column) -> Column:
    """A sheet value that counts as written: non-null and not empty text."""
    return c.isNotNull() & (c.cast("string") != "")


def first_sheet_rows(typed: DataFrame) -> DataFrame:
    """Per event id, the sheet row with the lowest (sheet_file, row_idx)."""
    return typed.groupBy("event_id").agg(
        F.min_by(F.struct(*UPDATABLE_COLUMNS), sheet_order()).alias("s")
    ).select("event_id", "s.*")


def update_records(typed: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(patched events, rejected sheet ids).

    Written sheet values replace stored ones as written; blanks keep the
    stored value; the chargeable flag always replaces.
    """
    first = first_sheet_rows(typed)
    s = first.select("event_id", *[F.col(c).alias(f"s_{c}") for c in UPDATABLE_COLUMNS])
    joined = stored.join(s, stored["id"] == s["event_id"], "left")
    patched = {}
    for c in UPDATABLE_COLUMNS:
        new = F.col(f"s_{c}")
        if c == "chargeable":
            patched[c] = F.when(F.col("event_id").isNotNull(), new).otherwise(F.col(c))
        else:
            patched[c] = F.when(_supplied(new), new.cast(stored.schema[c].dataType)).otherwise(F.col(c))
    events = joined.withColumns(patched).select(*stored.columns)
    rejects = first.select("event_id").join(stored.select(F.col("id").alias("event_id")), "event_id", "left_anti")
    return events, rejects


def review_diff(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per stored field the sheet would change, old and new value as text."""
    first = first_sheet_rows(typed)
    s = first.select("event_id", *[F.col(c).alias(f"s_{c}") for c in UPDATABLE_COLUMNS])
    joined = stored.select("id", *UPDATABLE_COLUMNS).join(s, F.col("id") == F.col("event_id"), "inner")

    def as_text(c: Column) -> Column:
        return c.cast("string")

    entries = []
    for c in UPDATABLE_COLUMNS:
        new, old = F.col(f"s_{c}"), F.col(c)
        changed = _supplied(new) & ~new.eqNullSafe(old.cast(typed.schema[c].dataType))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"), as_text(old).alias("stored_value"), as_text(new).alias("sheet_value"),
                changed.alias("changed"),
            )
        )
    return (
        joined.select("id", F.explode(F.array(*entries)).alias("e"))
        .where("e.changed")
        .select("id", "e.column_name", "e.stored_value", "e.sheet_value")
    )


def listed_rows(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Sheet rows whose event id is a stored event."""
    return typed.join(stored.select(F.col("id").alias("event_id")), "event_id", "left_semi")


def sheet_links(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct (event_id, relation, code_name) the sheet lists for stored events."""
    rows = listed_rows(typed, stored)
    fail_name = strip_ws(F.col("fail_code_name"))
    fails = rows.select("event_id", F.lit(FAIL).alias("relation"), F.when(fail_name != "", fail_name).alias("code_name"))
    roots = rows.select("event_id", F.lit(ROOT).alias("relation"), null_sentinel(F.col("root_code_name")).alias("code_name"))
    return fails.unionByName(roots).where(F.col("code_name").isNotNull()).distinct()


def code_names(fail_codes: DataFrame, root_codes: DataFrame) -> DataFrame:
    """(relation, code_id, code_name) of both code tables."""
    return fail_codes.select(F.lit(FAIL).alias("relation"), F.col("id").alias("code_id"), F.col("name").alias("code_name")).unionByName(
        root_codes.select(F.lit(ROOT).alias("relation"), F.col("id").alias("code_id"), F.col("name").alias("code_name"))
    )


def named_links(links: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored links with the name of their code (null when the code is missing)."""
    return links.join(codes, ["relation", "code_id"], "left")


def links_to_add(typed: DataFrame, stored: DataFrame, links: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(links to insert, unresolved sheet names).

    Sheet links resolve by exact name; each missing (event, code) appears once.
    """
    wanted = sheet_links(typed, stored)
    resolved = wanted.join(codes, ["relation", "code_name"], "left")
    unresolved = resolved.where(F.col("code_id").isNull()).select("event_id", "relation", "code_name")
    found = resolved.where(F.col("code_id").isNotNull())
    missing = found.join(links.select("event_id", "code_id"), ["event_id", "code_id"], "left_anti")
    return missing.select("event_id", "relation", "code_id", "code_name").distinct(), unresolved


def listed_events(typed: DataFrame, stored: DataFrame) -> DataFrame:
    return listed_rows(typed, stored).select("event_id").distinct()


def links_to_delete(typed: DataFrame, stored: DataFrame, links: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored links of listed events whose code name the sheet no longer lists."""
    listed = listed_events(typed, stored)
    mine = named_links(links.join(listed, "event_id", "left_semi"), codes)
    keep = sheet_links(typed, stored)
    return mine.join(keep, ["event_id", "relation", "code_name"], "left_anti").select(
        "id", "event_id", "relation", "code_name"
    )


def links_only_in_store(typed: DataFrame, stored: DataFrame, links: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored links of listed events whose code id is not among the resolved sheet links."""
    listed = listed_events(typed, stored)
    resolved = sheet_links(typed, stored).join(codes, ["relation", "code_name"], "inner").select("event_id", "code_id")
    mine = links.join(listed, "event_id", "left_semi")
    return mine.join(resolved, ["event_id", "code_id"], "left_anti").select("id", "event_id", "relation", "code_id")


def delete_records(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `table` whose id is not in `ids`."""
    return table.join(ids.select("id").distinct(), "id", "left_anti")


def upsert_by_name(table: DataFrame, names: DataFrame, prefix: str) -> DataFrame:
    """Add the names that `table` lacks, with new ids; is_new marks them.

    `names` has one column `name`; existing rows keep their ids.
    """
    new = names.select("name").where(F.col("name").isNotNull()).distinct().join(
        table.select("name"), "name", "left_anti"
    )
    added = new.select(hashed_id(F.col("name"), prefix=prefix).alias("id"), "name", F.lit(True).alias("is_new"))
    return table.select("id", "name", F.lit(False).alias("is_new")).unionByName(added)


def sheet_suppliers(review: DataFrame) -> DataFrame:
    """Cleaned supplier names of the sheet."""
    return review.select(null_sentinel(F.col("root_code_supplier_name")).alias("name"))


def review_children(review: DataFrame) -> DataFrame:
    """Distinct child records per event and relation, values as written."""
    base = review.select(F.col("id").alias("event_id"), *[c for c in review.columns if c != "id"])
    none = F.lit(None).cast("string")
    fails = base.select("event_id", F.lit(FAIL).alias("relation"), F.col("fail_code_name").alias("name"),
                        none.alias("chapter"), none.alias("supplier_name"), none.alias("part_on"),
                        none.alias("serial_off"), none.alias("serial_on"), none.alias("pool"), none.alias("spares_list"))
    roots = base.select("event_id", F.lit(ROOT).alias("relation"), F.col("root_code_name").alias("name"),
                        F.col("root_code_chapter").alias("chapter"), F.col("root_code_supplier_name").alias("supplier_name"),
                        none.alias("part_on"), none.alias("serial_off"), none.alias("serial_on"), none.alias("pool"),
                        none.alias("spares_list"))
    parts = base.select("event_id", F.lit("part_removal").alias("relation"), F.col("part_removal_name").alias("name"),
                        none.alias("chapter"), none.alias("supplier_name"),
                        F.col("part_removal_part_on").alias("part_on"), F.col("part_removal_serial_off").alias("serial_off"),
                        F.col("part_removal_serial_on").alias("serial_on"), F.col("part_removal_pool").alias("pool"),
                        F.col("part_removal_spares_list").alias("spares_list"))
    values = ["name", "chapter", "supplier_name", "part_on", "serial_off", "serial_on", "pool", "spares_list"]
    out = fails.unionByName(roots).unionByName(parts)
    return out.where(F.coalesce(*[F.col(v) for v in values]).isNotNull()).distinct()


def sync_fail_codes(typed: DataFrame, stored: DataFrame, links: DataFrame, fail_codes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fail-code links afterwards, fail-code table afterwards, link table afterwards).

    Listed events get exactly the sheet's fail codes; new names become codes;
    other events and root-code links are untouched.
    """
    listed = listed_events(typed, stored)
    wanted = sheet_links(typed, stored).where(F.col("relation") == FAIL)
    codes = upsert_by_name(fail_codes.select("id", "name"), wanted.select(F.col("code_name").alias("name")), "f")
    code_ids = codes.select(F.col("id").alias("code_id"), F.col("name").alias("code_name"))
    want_ids = wanted.join(code_ids, "code_name", "inner").select("event_id", "code_id", "code_name")
    fail_links = links.where(F.col("relation") == FAIL)
    existing = fail_links.groupBy("event_id", "code_id").agg(F.min("id").alias("link_id"))
    new_listed = want_ids.join(existing, ["event_id", "code_id"], "left").select(
        "event_id", "code_id", "code_name",
        F.coalesce("link_id", hashed_id(F.col("event_id"), F.col("code_id"), prefix="l")).alias("link_id"),
    )
    others = fail_links.join(listed, "event_id", "left_anti").join(code_ids, "code_id", "left").select(
        "event_id", "code_id", "code_name", F.col("id").alias("link_id")
    )
    after = new_listed.unionByName(others)
    created = F.current_timestamp().cast("timestamp_ntz")
    link_table = links.where(F.col("relation") != FAIL).unionByName(
        after.select(F.col("link_id").alias("id"), "event_id", "code_id", F.lit(FAIL).alias("relation"))
        .join(links.select("id", "created_at"), "id", "left")
        .withColumn("created_at", F.coalesce("created_at", created)),
        allowMissingColumns=True,
    )
    return after.select("event_id", "code_name", "link_id"), codes, link_table


def _clean_roots(typed: DataFrame) -> DataFrame:
    return typed.select(
        "sheet_file", "row_idx", "event_id",
        null_sentinel(F.col("root_code_name")).alias("root_name"),
        pad_chapter(F.col("root_code_chapter")).alias("root_chapter"),
        null_sentinel(F.col("supplier_name")).alias("root_supplier"),
    )


def upsert_root_codes(typed: DataFrame, root_codes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Root-code table after the sheet's first row per name sets new or non-null values."""
    rows = _clean_roots(typed).where(F.col("root_name").isNotNull())
    first = rows.groupBy("root_name").agg(
        F.min_by(F.struct("root_chapter", "root_supplier"), sheet_order()).alias("f")
    ).select(F.col("root_name").alias("name"), F.col("f.root_chapter").alias("s_chapter"),
             F.col("f.root_supplier").alias("s_supplier"))
    sup = suppliers.select(F.col("id").alias("s_supplier_id"), F.col("name").alias("s_supplier"))
    first = first.join(sup, "s_supplier", "left")
    merged = root_codes.join(first, "name", "full")
    return merged.select(
        F.coalesce("id", hashed_id(F.col("name"), prefix="r")).alias("id"),
        "name",
        F.coalesce("s_chapter", "chapter").alias("chapter"),
        F.coalesce("s_supplier_id", "supplier_id").alias("supplier_id"),
    )


def sync_root_codes(typed: DataFrame, stored: DataFrame, links: DataFrame, root_codes: DataFrame,
                    suppliers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(root-code links afterwards, root codes, suppliers, link table afterwards)."""
    sup_after = upsert_by_name(suppliers.select("id", "name"),
                               _clean_roots(typed).select(F.col("root_supplier").alias("name")), "s")
    codes = upsert_root_codes(typed, root_codes, sup_after)
    listed = listed_events(typed, stored)
    wanted = sheet_links(typed, stored).where(F.col("relation") == ROOT)
    code_ids = codes.select(F.col("id").alias("code_id"), F.col("name").alias("code_name"))
    want_ids = wanted.join(code_ids, "code_name", "inner").select("event_id", "code_id")
    root_links = links.where(F.col("relation") == ROOT)
    existing = root_links.groupBy("event_id", "code_id").agg(F.min("id").alias("link_id"))
    new_listed = want_ids.join(existing, ["event_id", "code_id"], "left").select(
        "event_id", "code_id", F.coalesce("link_id", hashed_id(F.col("event_id"), F.col("code_id"), prefix="l")).alias("link_id")
    )
    others = root_links.join(listed, "event_id", "left_anti").select("event_id", "code_id", F.col("id").alias("link_id"))
    after = new_listed.unionByName(others)
    described = after.join(codes.select(F.col("id").alias("code_id"), F.col("name").alias("root_code_name"),
                                        "chapter", "supplier_id"), "code_id", "left").join(
        sup_after.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name")), "supplier_id", "left"
    )
    created = F.current_timestamp().cast("timestamp_ntz")
    link_table = links.where(F.col("relation") != ROOT).unionByName(
        after.select(F.col("link_id").alias("id"), "event_id", "code_id", F.lit(ROOT).alias("relation"))
        .join(links.select("id", "created_at"), "id", "left")
        .withColumn("created_at", F.coalesce("created_at", created)),
        allowMissingColumns=True,
    )
    return (described.select("event_id", "root_code_name", "chapter", "supplier_name"), codes,
            sup_after.drop("is_new"), link_table)


def _clean_removals(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """The sheet's rows that name a part removal of a stored event."""
    rows = listed_rows(typed, stored)
    name = strip_ws(F.col("part_removal_name"))

    def value(c: str) -> Column:
        v = null_placeholder_part(F.col(c))
        return F.when(v != "", v)

    return rows.select(
        "event_id", F.when(name != "", name).alias("name"), "sheet_file", "row_idx",
        value("part_removal_part_on").alias("part_on"), value("part_removal_serial_off").alias("serial_off"),
        value("part_removal_serial_on").alias("serial_on"), F.col("part_removal_pool").alias("pool"),
        F.col("part_removal_spares_list").alias("spares_list"),
    ).where(F.col("name").isNotNull())


def sheet_removals(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """The sheet's part removals of stored events, first row per (event, name)."""
    return _clean_removals(typed, stored).groupBy("event_id", "name").agg(
        F.min_by(F.struct("part_on", "serial_off", "serial_on", "pool", "spares_list"), sheet_order()).alias("r")
    ).select("event_id", "name", "r.*")


REMOVAL_COLUMNS = ["id", "event_id", "name", "part_on", "serial_off", "serial_on", "pool", "spares_list"]


def upsert_by_id(typed: DataFrame, stored: DataFrame, removals: DataFrame) -> DataFrame:
    """Part removals after updating known (event, name) pairs and inserting the rest."""
    sheet = sheet_removals(typed, stored).select(
        "event_id", "name", *[F.col(c).alias(f"s_{c}") for c in ["part_on", "serial_off", "serial_on", "pool", "spares_list"]]
    )
    merged = removals.join(sheet, ["event_id", "name"], "full")
    return merged.select(
        F.coalesce("id", hashed_id(F.col("event_id"), F.col("name"), prefix="p")).alias("id"),
        "event_id", "name",
        F.coalesce("s_part_on", "part_on").alias("part_on"),
        F.coalesce("s_serial_off", "serial_off").alias("serial_off"),
        F.coalesce("s_serial_on", "serial_on").alias("serial_on"),
        F.coalesce("s_pool", "pool").alias("pool"),
        F.coalesce("s_spares_list", "spares_list").alias("spares_list"),
    )


def sync_part_removals(typed: DataFrame, stored: DataFrame, removals: DataFrame) -> DataFrame:
    """Part removals after update, insert and deletion of names the sheet dropped."""
    listed = listed_events(typed, stored)
    names = sheet_removals(typed, stored).select("event_id", "name")
    dropped = removals.join(listed, "event_id", "left_semi").join(names, ["event_id", "name"], "left_anti").select("id")
    return upsert_by_id(typed, stored, delete_records(removals, dropped).select(*REMOVAL_COLUMNS))


def export_review(events: DataFrame, links: DataFrame, fail_codes: DataFrame, root_codes: DataFrame,
                  suppliers: DataFrame, removals: DataFrame) -> DataFrame:
    """Events with the product of their fail codes, root codes and part removals.

    Each list contributes one null row when empty. The three child lists are
    joined on event_id, so the joins share one partitioning of the events.
    Rich text is cleaned once per event, before the joins multiply the rows; rows are sorted by start date, nulls last.
    """
    fails = links.where(F.col("relation") == FAIL).join(
        fail_codes.select(F.col("id").alias("code_id"), F.col("name").alias("fail_code_name")), "code_id", "left"
    ).select(F.col("event_id").alias("id"), "fail_code_name")
    roots = (
        links.where(F.col("relation") == ROOT)
        .join(root_codes.select(F.col("id").alias("code_id"), F.col("name").alias("root_code_name"),
                                F.col("chapter").alias("root_code_chapter"), "supplier_id"), "code_id", "left")
        .join(suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("root_code_supplier_name")),
              "supplier_id", "left")
        .select(F.col("event_id").alias("id"), "root_code_name", "root_code_chapter", "root_code_supplier_name")
    )
    parts = removals.select(
        F.col("event_id").alias("id"), F.col("name").alias("part_removal_name"),
        F.col("part_on").alias("part_removal_part_on"), F.col("serial_off").alias("part_removal_serial_off"),
        F.col("serial_on").alias("part_removal_serial_on"), F.col("pool").alias("part_removal_pool"),
        F.col("spares_list").alias("part_removal_spares_list"),
    )
    cleaned = events.withColumns({c: html_to_text(F.col(c)) for c in RICH_TEXT_COLUMNS})
    wide = cleaned.join(fails, "id", "left").join(roots, "id", "left").join(parts, "id", "left")
    return wide.select(*REVIEW_COLUMNS).orderBy(F.col("start_date").asc_nulls_last(), "id")


def review_round_trip_loss(events: DataFrame) -> DataFrame:
    """Stored values that an export of these events, uploaded unedited, would change.

    Rich text comes back flattened, and an unset chargeable flag as false.
    """
    flat = {c: html_to_text(F.col(c)) for c in RICH_TEXT_COLUMNS}
    value = lambda name, old, new: F.struct(F.lit(name).alias("column_name"), old.alias("stored_value"), new.alias("returned_value"))
    values = [F.when((new != "") & (new != F.col(c)), value(c, F.col(c), new)) for c, new in flat.items()]
    unset = value("chargeable", F.lit(None).cast("string"), F.lit("false"))
    values.append(F.when(F.col("chargeable").isNull(), unset))
    return events.select("id", F.inline(F.array_compact(F.array(*values))))


def review_conflicts(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Sheet values that an upload drops because an earlier row of the same record wins.

    Records are events, part removals and root codes. One row per record,
    column and distinct value lost.
    """
    none = F.lit(None).cast("string")

    def values(rows: DataFrame, entity: str, event_id: Column, name: Column, columns: dict[str, str]) -> DataFrame:
        each = F.array(*(F.struct(F.lit(out).alias("column_name"), F.col(c).cast("string").alias("value")) for c, out in columns.items()))
        key = [F.lit(entity).alias("entity"), event_id.alias("event_id"), name.alias("name"), sheet_order().alias("at")]
        return rows.select(*key, F.inline(each))

    removals, roots = _clean_removals(typed, stored), _clean_roots(typed).where("root_name is not null")
    removal_columns = {c: f"part_removal_{c}" for c in ("part_on", "serial_off", "serial_on", "pool", "spares_list")}
    root_columns = {"root_chapter": "root_code_chapter", "root_supplier": "root_code_supplier_name"}
    rows = values(listed_rows(typed, stored), "event", F.col("event_id"), none, {c: c for c in UPDATABLE_COLUMNS})
    rows = rows.unionByName(values(removals, "part_removal", F.col("event_id"), F.col("name"), removal_columns))
    rows = rows.unionByName(values(roots, "root_code", none, F.col("root_name"), root_columns))
    key = ["entity", "event_id", "name", "column_name"]
    distinct = rows.groupBy(*key, F.when(F.col("value") != "", F.col("value")).alias("lost_value")).agg(F.min("at").alias("at"))
    kept = F.first("lost_value").over(Window.partitionBy(*key).orderBy("at")).alias("kept_value")
    lost = F.col("lost_value").isNotNull() & ~F.col("lost_value").eqNullSafe(F.col("kept_value"))
    return distinct.select(*key, kept, "lost_value").where(lost)
