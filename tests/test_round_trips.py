"""Written tables read back as they were."""

import datetime as dt

from groundtime.plans.correlate import MATCH_SCHEMA, read_match_tables, write_match_tables
from groundtime.plans.review import read_review_export, review_schema, write_review_export


def match(feed, month, row):
    values = {"feed": feed, "reference_month": month, "kind": "interruption", "source_file": "f", "row_idx": row, "other_ref": "1", "match_rule": None}
    return tuple(values[name] for name in MATCH_SCHEMA.names)


def test_a_month_of_matches_is_replaced_whole(spark, tmp_path):
    path, january, february = f"{tmp_path}/matches", dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    frame = lambda rows: spark.createDataFrame(rows, MATCH_SCHEMA)
    stored = lambda: sorted((r.reference_month, r.feed, r.row_idx) for r in read_match_tables(spark, path).collect())
    write_match_tables(frame([match("azul", january, 1), match("klm", january, 2), match("klm", february, 3)]), path)
    write_match_tables(frame([match("klm", january, 4)]), path, january)
    assert stored() == [(january, "klm", 4), (february, "klm", 3)]
    write_match_tables(frame([]), path, january)
    assert stored() == [(february, "klm", 3)]


def test_review_texts_keep_spaces_breaks_nulls_and_empty_text(spark, tmp_path):
    texts = ["  outer spaces ", "", None, "two\nlines", 'a "quoted", text', " // note", "back\\slash", "end\n"]
    columns = review_schema().names
    rows = [tuple({"id": f"{i:02}", "header": text}.get(name) for name in columns) for i, text in enumerate(texts)]
    path = write_review_export(spark.createDataFrame(rows, review_schema()), str(tmp_path))
    assert [r.header for r in read_review_export(spark, path).orderBy("id").collect()] == texts
