import datetime as dt

from groundtime.plans.analytics import downtime_by_aircraft_month
from groundtime.streaming.jobs import SHUFFLE_PARTITIONS, run_totals_stream


def test_totals_keep_a_small_state_in_few_partitions(spark, tmp_path):
    rows = [(f"a{k % 3}", dt.date(2024, 1 + k % 4, 5), float(k), None) for k in range(24)]
    events = spark.createDataFrame(rows, "aircraft_id string, start_date date, downtime_hours double, release_date date")
    events.repartition(3).write.parquet(f"{tmp_path}/landing")
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, "40")
    try:
        totals = run_totals_stream(spark, f"{tmp_path}/landing", events.schema, f"{tmp_path}/out")
        assert sorted(totals.collect()) == sorted(downtime_by_aircraft_month(events).collect())
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)
    parts = [p for p in (tmp_path / "out/_checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == 16
