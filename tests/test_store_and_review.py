"""Inserts, reconciliation vectors and the laws of applying a review."""

import datetime as dt

from pyspark.sql import functions as F

from groundtime.operators import reconcile as R
from groundtime.operators.store import insert_records
from groundtime.plans.review import Store, plan_apply_review
from groundtime.sources.tables import Tables

CAND = "source_file string, row_idx bigint, problem_id string, event_description string, aircraft_id string, " \
       "start_date date, start_time string"


def test_insert_duplicates(spark):
    d = dt.date(2024, 1, 1)
    cands = spark.createDataFrame(
        [("f2", 1, None, "x", "a1", d, "10:00:00"), ("f1", 5, None, "y", "a1", d, "10:00:00"),
         ("f1", 6, None, "z", "a1", d, None), ("f1", 7, None, "z", "a1", d, None),
         ("f1", 8, None, "w", "a2", d, "09:00:00")], CAND)
    stored = spark.createDataFrame([("a2", d, "09:00:00")], "aircraft_id string, start_date date, start_time string")
    got = {(r.source_file, r.row_idx): (r.success, r.status_code) for r in insert_records(cands, stored).collect()}
    assert got[("f1", 5)] == (True, None) and got[("f2", 1)] == (False, "DUPLICATE_VALUE")
    assert got[("f1", 6)] == (True, None) and got[("f1", 7)] == (True, None)
    assert got[("f1", 8)] == (False, "DUPLICATE_VALUE")


def test_inserting_successes_again_fails(spark):
    d = dt.date(2024, 1, 1)
    cands = spark.createDataFrame([("f", 1, None, "x", "a1", d, "10:00:00"), ("f", 2, None, "x", "a1", d, "11:00:00")], CAND)
    first = insert_records(cands, spark.createDataFrame([], "aircraft_id string, start_date date, start_time string"))
    stored = first.where("success").select("aircraft_id", "start_date", "start_time")
    again = insert_records(cands, stored).collect()
    assert all(not r.success for r in again)


def _review(spark, rows):
    cols = R.REVIEW_COLUMNS
    data = []
    for i, r in enumerate(rows):
        full = {c: None for c in cols}
        full.update(r)
        data.append(("s", i, *[full[c] for c in cols]))
    schema = "sheet_file string, row_idx bigint, " + ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(data, schema)


def _store(spark):
    events = spark.createDataFrame([("e1", "x", None), ("e2", "y", None)], "id string, header string, chargeable boolean")
    for c in R.UPDATABLE_COLUMNS + ["name", "registration", "operator"]:
        if c not in events.columns:
            typ = "date" if c in R.DATE_COLUMNS else "string"
            events = events.withColumn(c, F.lit(None).cast(typ))
    links = spark.createDataFrame(
        [("l1", "e1", "cA", "fail_code", None), ("l2", "e1", "cB", "fail_code", None), ("l3", "e2", "cA", "fail_code", None)],
        "id string, event_id string, code_id string, relation string, created_at timestamp_ntz")
    fails = spark.createDataFrame([("cA", "A"), ("cB", "B"), ("cC", "C")], "id string, name string")
    roots = spark.createDataFrame([], "id string, name string, chapter string, supplier_id string")
    sups = spark.createDataFrame([], "id string, name string")
    removals = spark.createDataFrame([], "id string, event_id string, name string, part_on string, serial_off string, "
                                         "serial_on string, pool boolean, spares_list boolean")
    return Store(events, links, fails, roots, sups, removals)


def test_sync_fail_codes_vector(spark):
    store = _store(spark)
    review = _review(spark, [{"id": "e1", "fail_code_name": "B"}, {"id": "e1", "fail_code_name": " C "}])
    typed = R.scan_review_sheet(review)
    links, _, _ = R.sync_fail_codes(typed, store.events, store.links, store.fail_codes)
    got = sorted((r.event_id, r.code_name) for r in links.collect())
    assert got == [("e1", "B"), ("e1", "C"), ("e2", "A")]


def test_blank_code_drops_all_links(spark):
    store = _store(spark)
    typed = R.scan_review_sheet(_review(spark, [{"id": "e1", "fail_code_name": "  "}]))
    links, _, _ = R.sync_fail_codes(typed, store.events, store.links, store.fail_codes)
    assert sorted((r.event_id, r.code_name) for r in links.collect()) == [("e2", "A")]


def test_blank_keeps_stored_value_and_unknown_ids_rejected(spark):
    store = _store(spark)
    typed = R.scan_review_sheet(_review(spark, [{"id": "e1", "header": ""}, {"id": "e2", "header": "new"},
                                                 {"id": "zz", "header": "q"}]))
    events, rejects = R.update_records(typed, store.events)
    got = {r.id: r.header for r in events.collect()}
    assert got == {"e1": "x", "e2": "new"}
    assert [r.event_id for r in rejects.collect()] == ["zz"]


def test_two_new_removals_inserted(spark):
    store = _store(spark)
    typed = R.scan_review_sheet(_review(spark, [
        {"id": "e1", "part_removal_name": "P1", "part_removal_serial_off": "N/A", "part_removal_pool": "True"},
        {"id": "e1", "part_removal_name": "P2", "part_removal_serial_off": "SN1"},
    ]))
    got = sorted((r.name, r.serial_off, r.pool) for r in R.sync_part_removals(typed, store.events, store.removals).collect())
    assert got == [("P1", None, True), ("P2", "SN1", False)]


def test_export_product_counts(spark):
    store = _store(spark)
    links = store.links.unionByName(spark.createDataFrame(
        [("l4", "e1", "r1", "root_code", None), ("l5", "e1", "r2", "root_code", None)], store.links.schema))
    removals = spark.createDataFrame([(f"p{i}", "e1", f"P{i}", None, None, None, False, False) for i in range(3)],
                                     store.removals.schema)
    out = R.export_review(store.events, links, store.fail_codes, store.root_codes,
                          store.suppliers, removals)
    counts = {r.id: r["count"] for r in out.groupBy("id").count().collect()}
    assert counts == {"e1": 12, "e2": 1}


def test_apply_review_twice_equals_once(spark, small):
    t = Tables(spark, small)
    store = Store(t.stored_events, t.event_code_links, t.fail_codes, t.root_codes, t.component_suppliers,
                  t.part_removals)
    once = plan_apply_review(t.review_rows, store)
    store2 = Store(once.events, once.links, once.fail_codes, once.root_codes, once.suppliers, once.removals)
    twice = plan_apply_review(t.review_rows, store2)

    def rows(df, cols):
        return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())

    ev_cols = [c for c in once.events.columns if c != "modified_at"]
    assert rows(once.events, ev_cols) == rows(twice.events, ev_cols)
    assert rows(once.links, ["event_id", "code_id", "relation"]) == rows(twice.links, ["event_id", "code_id", "relation"])
    assert rows(once.removals, ["event_id", "name", "part_on", "pool"]) == rows(twice.removals, ["event_id", "name", "part_on", "pool"])
    doubled = plan_apply_review(t.review_rows.unionByName(t.review_rows.limit(5)), store)
    assert rows(doubled.events, ev_cols) == rows(once.events, ev_cols)
