"""Review reconciliation on small made-up sheets and stores, with the expected rows written out."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from groundtime.functions.payload import sparse_payload
from groundtime.operators import reconcile as R

EVENT_TYPES = {c: "date" for c in R.DATE_COLUMNS} | {"chargeable": "boolean"}
LINKS = "id string, event_id string, code_id string, relation string, created_at timestamp_ntz"


@pytest.fixture(scope="module")
def events(spark):
    rows = [("e1", "old text", dt.date(2024, 1, 2), True), ("e2", None, None, None), ("e3", "kept", None, False)]
    table = spark.createDataFrame(rows, "id string, header string, start_date date, chargeable boolean")
    return table.withColumns({c: F.lit(None).cast(EVENT_TYPES.get(c, "string")) for c in R.UPDATABLE_COLUMNS if c not in table.columns})


@pytest.fixture(scope="module")
def codes(spark):
    fail = spark.createDataFrame([("f1", "21-10-001"), ("f2", "21-10-002"), ("f3", "32-00-001")], "id string, name string")
    root = spark.createDataFrame([("r1", "PUMP", "29", "s1"), ("r2", "VALVE", None, None)], "id string, name string, chapter string, supplier_id string")
    return fail, root


@pytest.fixture(scope="module")
def links(spark):
    rows = [("l1", "e1", "f1", "fail_code"), ("l2", "e1", "f2", "fail_code"), ("l3", "e1", "r1", "root_code"), ("l4", "e2", "f1", "fail_code"),
            ("l5", "e1", "gone", "fail_code"), ("l6", "e3", "r2", "root_code")]
    return spark.createDataFrame([(*row, None) for row in rows], LINKS)


def sheet(spark, *rows):
    columns = ["sheet_file", "row_idx", *R.REVIEW_COLUMNS]
    data = [tuple({"sheet_file": "s", "row_idx": k, **row}.get(c) for c in columns) for k, row in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'row_idx' else 'string'}" for c in columns))


def rows(table, *columns):
    return sorted((tuple(row) for row in table.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def review(spark):
    """e1 keeps 21-10-002 and gains 32-00-001 and VALVE; e2 lists nothing; e9 is not stored."""
    return sheet(
        spark,
        {"id": "e1", "fail_code_name": " 21-10-002 ", "root_code_name": "valve", "header": "new text", "start_date": "03/01/2024", "chargeable": "0"},
        {"id": "e1", "fail_code_name": "32-00-001", "root_code_name": "N/A", "header": "later row"},
        {"id": "e1", "fail_code_name": "99-99-999"},
        {"id": "e2", "header": ""},
        {"id": "e9", "fail_code_name": "21-10-001"},
    )


def test_links_follow_the_sheet(events, codes, links, review):
    typed, names = R.scan_review_sheet(review), R.code_names(*codes)
    added, unresolved = R.links_to_add(typed, events, links, names)
    assert rows(added, "event_id", "relation", "code_id", "code_name") == [("e1", "fail_code", "f3", "32-00-001"), ("e1", "root_code", "r2", "VALVE")]
    assert rows(unresolved, "event_id", "code_name") == [("e1", "99-99-999")]
    dropped = R.links_to_delete(typed, events, links, names)
    assert rows(dropped, "id", "code_name") == [("l1", "21-10-001"), ("l3", "PUMP"), ("l4", "21-10-001"), ("l5", None)]
    assert rows(R.links_only_in_store(typed, events, links, names), "id", "code_id") == [("l1", "f1"), ("l3", "r1"), ("l4", "f1"), ("l5", "gone")]
    assert rows(R.delete_records(links, dropped), "id") == [("l2",), ("l6",)]


def test_diff_lists_what_the_first_row_changes(events, review):
    found = R.review_diff(R.scan_review_sheet(review), events)
    assert rows(found, "id", "column_name", "stored_value", "sheet_value") == [
        ("e1", "chargeable", "true", "false"), ("e1", "header", "old text", "new text"), ("e1", "start_date", "2024-01-02", "2024-01-03"),
        ("e2", "chargeable", None, "false")]


def test_names_are_added_once(spark):
    table = spark.createDataFrame([("s1", "ACME")], "id string, name string")
    names = R.sheet_suppliers(sheet(spark, *({"root_code_supplier_name": n} for n in (" acme", "Beta", "BETA ", "NI", "", None))))
    after = R.upsert_by_name(table, names, "s")
    assert rows(after, "name", "is_new") == [("ACME", False), ("BETA", True)]
    again = R.upsert_by_name(after.select("id", "name"), names, "s")
    assert rows(again, "id", "name") == rows(after, "id", "name") and again.where("is_new").isEmpty()


def test_root_codes_take_the_first_row_and_keep_blanks(spark, events, codes, links):
    review = sheet(
        spark,
        {"id": "e1", "root_code_name": " pump", "root_code_chapter": "", "root_code_supplier_name": "beta"},
        {"id": "e1", "root_code_name": "SEAL", "root_code_chapter": "5.0", "root_code_supplier_name": "0"},
        {"id": "e2", "root_code_name": "PUMP", "root_code_chapter": "30"},
    )
    suppliers = spark.createDataFrame([("s1", "ACME")], "id string, name string")
    after, roots, companies, table = R.sync_root_codes(R.scan_review_sheet(review), events, links, codes[1], suppliers)
    assert rows(after, "event_id", "root_code_name", "chapter", "supplier_name") == [
        ("e1", "PUMP", "29", "BETA"), ("e1", "SEAL", "05", None), ("e2", "PUMP", "29", "BETA"), ("e3", "VALVE", None, None)]
    assert rows(roots, "name", "chapter") == [("PUMP", "29"), ("SEAL", "05"), ("VALVE", None)]
    assert rows(companies, "name") == [("ACME",), ("BETA",)]
    assert {"l1", "l2", "l3", "l4", "l5", "l6"} <= {row.id for row in table.collect()} and table.count() == 8


def test_known_removals_are_updated_and_new_ones_inserted(spark, events):
    removals = spark.createDataFrame(
        [("p1", "e1", "PN-1", "ON1", "OFF1", None, False, True), ("p2", "e1", "PN-9", None, None, None, True, False)],
        "id string, event_id string, name string, part_on string, serial_off string, serial_on string, pool boolean, spares_list boolean")
    part = lambda name, **values: {"id": "e1", "part_removal_name": name} | {f"part_removal_{k}": v for k, v in values.items()}
    typed = R.scan_review_sheet(sheet(spark, part(" PN-1", part_on="ON2", serial_off="N/A", serial_on="7", pool="1"), part("PN-1", part_on="late"), part("PN-2")))
    after = R.upsert_by_id(typed, events, removals)
    columns = ["name", "part_on", "serial_off", "serial_on", "pool", "spares_list"]
    assert rows(after, *columns) == [("PN-1", "ON2", "OFF1", "7", True, False), ("PN-2", None, None, None, False, False), ("PN-9", None, None, None, True, False)]
    assert {"p1", "p2"} < {row.id for row in after.collect()}


def test_children_are_split_as_written(spark):
    row = {"id": "e1", "fail_code_name": " A", "root_code_name": "R", "root_code_chapter": "5", "part_removal_name": "P", "part_removal_pool": "no"}
    found = R.review_children(sheet(spark, row, row, {"id": "e1", "fail_code_name": " A"}, {"id": "e2"}))
    assert rows(found, "event_id", "relation", "name", "chapter", "pool") == [
        ("e1", "fail_code", " A", None, None), ("e1", "part_removal", "P", None, "no"), ("e1", "root_code", "R", "5", None)]


def test_payloads_hold_supplied_fields_only(spark):
    data = [("a", "x", "", 0.0, False, dt.date(2024, 1, 2)), ("b", None, " ", float("nan"), None, None)]
    table = spark.createDataFrame(data, "id string, name string, note string, hours double, open boolean, day date")
    found = {key: json.loads(payload) for key, payload in sparse_payload(table).collect()}
    assert found == {"a": {"name": "x", "hours": 0.0, "open": False, "day": "2024-01-02"}, "b": {"note": " "}}
