import datetime as dt

from pyspark.sql import functions as F

from groundtime.functions.dates import combine_date_time


def test_each_date_layout_is_tried_once(spark, capsys):
    """Reading the dates of feeds is the longest step of ingestion."""
    cells = ["2024/3/5 7:08", "2024-03-05 23:59:59", " 2024/3/5 24:00 ", "5.3.2024", "", None]
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").coalesce(1)
    read = rows.select(combine_date_time(F.col("cell"), None, "y/M/d").alias("at"))
    midnight = dt.datetime(2024, 3, 5)
    expected = [midnight.replace(hour=7, minute=8), midnight.replace(hour=23, minute=59, second=59), midnight, None, None, None]
    assert [r.at for r in read.collect()] == expected
    read.explain()
    assert capsys.readouterr().out.count("gettimestamp(") == 2
