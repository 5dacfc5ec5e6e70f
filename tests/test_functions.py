"""Column rules against hand-worked vectors."""

import datetime as dt

from pyspark.sql import functions as F

from groundtime.functions import dates as D
from groundtime.functions import text as T


def one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_prefix_registration(spark):
    assert one(spark, [" ABC", "PH-ABC", None], lambda c: T.registration_with_prefix(c, "PH-")) == [
        "PH-ABC", "PH-ABC", None]


def test_compact_registration(spark):
    assert one(spark, ["PH-ABC", "PHABC", "A-B-C"], T.compact_registration) == ["PHABC", "PHABC", "AB-C"]


def test_strip_leading_zeros_and_chapter(spark):
    assert one(spark, ["05", "00", "320"], T.strip_leading_zeros) == ["5", "0", "320"]
    assert one(spark, ["05", "5.0", "00", " 21 ", "5.5", "x"], T.chapter_number) == ["5", "5", "0", "21", None, None]


def test_pad_chapter(spark):
    assert one(spark, ["5", "5.0", "321", "", "21.0", None, "abc"], T.pad_chapter) == [
        "05", "05", "321", None, "21", None, None]


def test_station_and_work_order(spark):
    assert one(spark, ["VCP-H", "CGH", "CGH-H"], T.strip_station_suffix) == ["VCP", "CGH", "CGH"]
    assert one(spark, ["1200.0", "0", "-1", " 77 ", None], T.clean_work_order) == ["1200", None, None, "77", None]


def test_split_problem_action(spark):
    df = spark.createDataFrame([("PROB: leak ACTION: seal",), ("ACTION: seal",), (None,)], "n string")
    d, a = T.split_problem_action(F.col("n"))
    assert [tuple(r) for r in df.select(d, a).collect()] == [
        ("PROB: leak ", "ACTION: seal"), ("ACTION: seal", "ACTION: seal"), (None, None)]


def test_first_non_blank(spark):
    df = spark.createDataFrame([("  ", "x"), ("a", "x"), (None, "y")], "v string, f string")
    assert [r[0] for r in df.select(T.first_non_blank(F.col("v"), F.col("f"))).collect()] == ["x", "a", "y"]


def test_text_to_html_and_back(spark):
    assert one(spark, ["a\r\nb", "x\ny"], T.text_to_html) == ["a<br />b", "x<br />y"]
    long = "a" * 40005 + "\n"
    assert len(one(spark, [long], T.text_to_html)[0]) == 40000
    assert one(spark, ["<p>None left<br />ok</p>", "a<BR>b<br/>c", None], T.html_to_text) == [
        "None left // ok", "a // b // c", None]


def test_null_sentinels_and_parts(spark):
    assert one(spark, [" n/a ", "ni", "0", "valve", "  ", None], T.null_sentinel) == [
        None, None, None, "VALVE", None, None]
    assert one(spark, ["N/A", "NOT-KNOWN", "AB-12", "TBD", "SN0012345", None], T.null_placeholder_part) == [
        None, None, "AB-12", None, "SN0012345", None]


def test_parse_flag(spark):
    assert one(spark, ["Verdadeiro", "yes", None, "TRUE", "1", "true"], T.parse_flag) == [
        True, False, False, False, True, True]


def test_combine_date_time(spark):
    df = spark.createDataFrame(
        [("03/04/2021", "7:5 UTC"), ("03/04/2021", None), (None, "10:00"), ("31/02/2021", "10:00"),
         ("2021-04-03", "25:00")], "d string, t string")
    got = [r[0] for r in df.select(D.combine_date_time(F.col("d"), F.col("t"), "d/M/y")).collect()]
    assert got == [dt.datetime(2021, 4, 3, 7, 5), dt.datetime(2021, 4, 3), None, None, dt.datetime(2021, 4, 3)]


def test_combined_cell(spark):
    df = spark.createDataFrame([("2024/06/27 01:19:00",), ("27/6/2024 18:29",)], "d string")
    got = [r[0] for r in df.select(D.combine_date_time(F.col("d"), None, "y/M/d")).collect()]
    assert got == [dt.datetime(2024, 6, 27, 1, 19), None]


def test_parse_duration(spark):
    rows = [("2.5",), ("02:30:59",), ("26:15",), ("1900-01-02 03:30:00",), ("soon",), ("2,5",), ("",)]
    df = spark.createDataFrame(rows, "r string").withColumns(
        {"s": F.lit(dt.datetime(2021, 1, 1, 22, 0)), "e": F.lit(dt.datetime(2021, 1, 2, 1, 30))})
    got = [r[0] for r in df.select(D.parse_duration(F.col("r"), F.col("s"), F.col("e"))).collect()]
    assert got == [2.5, 2.5, 26.25, 51.5, None, None, 3.5]


def test_month_from_path(spark):
    paths = ["/x/4 - EMEA/A/2021/03/E2/f.xlsx", "/x/A/2021/3/batch 0-3/f.xlsx", "/x/A/f.xlsx", "/x/2021/13/f"]
    assert one(spark, paths, D.month_from_path) == [dt.date(2021, 3, 1), dt.date(2021, 3, 1), None, None]


def test_review_dates(spark):
    assert one(spark, ["2024-05-06", "2024-05-06 10:11:12", "06/05/2024", "junk", None], D.parse_review_date) == [
        dt.date(2024, 5, 6)] * 3 + [None, None]
