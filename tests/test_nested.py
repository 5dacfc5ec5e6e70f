"""Flattening of nested records."""

from groundtime.operators.nested import flatten_relations

ENVELOPE = "attributes struct<type:string,url:string>"


def test_any_depth_and_any_names(spark):
    deep = f"struct<{ENVELOPE.replace(' ', ':', 1)},`a.b`:int,owner:struct<`first name`:string,site:struct<code:string,tags:array<string>>>>"
    rows = [
        (("link", "/1"), 1, (("event", "/e"), 7, ("Ann", ("OSL", ["x", "y"]))), [("kept",)]),
        (("link", "/2"), 2, (None, None, (None, None)), None),
        (None, 2, None, []),
    ]
    flat = flatten_relations(spark.createDataFrame(rows, f"{ENVELOPE}, `odd id` int, event {deep}, parts array<struct<name:string>>"))
    assert flat.columns == ["odd id", "event_a.b", "event_owner_first name", "event_owner_site_code", "event_owner_site_tags", "parts"]
    found = [tuple(row) for row in flat.collect()]
    assert found == [(1, 7, "Ann", "OSL", ["x", "y"], [("kept",)]), (2, None, None, None, None, None), (2, None, None, None, None, [])]


def test_a_flat_table_stays_as_it_is(spark):
    table = spark.createDataFrame([(1, "x", None), (1, "x", None)], "id int, attributes string, `a_b` date")
    flat = flatten_relations(table)
    assert flat.schema == table.schema and flat.collect() == table.collect()


def test_only_the_fields_asked_for_are_read(spark, tmp_path):
    path = str(tmp_path / "records")
    spark.createDataFrame([(1, ("x", "y"))], "id int, event struct<name:string,text:string>").write.parquet(path)
    plan = flatten_relations(spark.read.parquet(path)).select("event_name")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event:struct<name:string>>" in plan
