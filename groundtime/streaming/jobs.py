"""Structured Streaming versions of ingestion, store totals and interruption matching.

Each stream reads a folder where new Parquet files arrive, keeps a checkpoint
so a restart resumes after the last committed batch, and writes each batch
idempotently: a replayed batch rewrites its own output partition instead of
appending twice.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundtime.functions.text import strip_leading_zeros, strip_ws
from groundtime.operators.linkage import Linkage, pair_by_day_registration_chapter, scan_interruptions
from groundtime.operators.store import CANDIDATE_ORDER, event_id, insert_records
from groundtime.plans.analytics import downtime_by_aircraft_month
from groundtime.plans.ingest import (
    STATUS_FAILED,
    STATUS_SENT,
    STATUS_UP_TO_DATE,
    IngestParams,
    IngestSources,
    ledger_rows,
    new_events,
    outcome_rows,
    plan_candidates,
)
from groundtime.session import read_if_written

BATCH = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id:010d}"


def run_ingest_stream(
    spark: SparkSession,
    landing: str,
    listing_schema: T.StructType,
    src: IngestSources,
    params: IngestParams,
    out_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Ingest listing files as they land; returns all outcome rows when caught up.

    Each batch writes its candidate rows, rejects and ledger rows under its own
    batch partition, replacing what a failed attempt of the same batch left.
    The candidates feed a second stream, whose state holds the first candidate
    of each event in the order of a run over all files. When an earlier one
    arrives, only that event is written again, so the order of arrival makes no
    difference. `stream_events` gives the stored events.

    If the grid is laid out by file (`lay_out_by_file`), a batch reads only the
    folders of its own files.
    """
    run_time = params.run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    params = replace(params, run_time=run_time)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, table: str) -> DataFrame:
            path = _batch_path(f"{out_dir}/{table}", batch_id)
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        step = replace(src, listing=batch.select("path", "size_bytes", "modified_at"))
        rows, rejects, files = plan_candidates(step, params)
        inserted = insert_records(write(rows, "candidates"), src.stored_events).where("success")
        failed = not write(rejects, "dead_letter").isEmpty()
        status = STATUS_FAILED if failed else (STATUS_UP_TO_DATE if inserted.isEmpty() else STATUS_SENT)
        write(ledger_rows(spark, files, status, run_time), "file_log")

    query = (
        spark.readStream.schema(listing_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    candidates = spark.read.parquet(f"{out_dir}/candidates")
    _keep_first_candidates(spark, candidates, src.stored_events, run_time, out_dir)
    return outcome_rows(insert_records(candidates.drop(BATCH), src.stored_events, _latest(spark, f"{out_dir}/first_candidates")))


def _keep_first_candidates(spark: SparkSession, candidates: DataFrame, stored: DataFrame, run_time: _dt.datetime, out_dir: str) -> None:
    """Bring the first candidate of each event, and the events stored from them, up to date with new candidates."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        path = _batch_path(f"{out_dir}/first_candidates", batch_id)
        changed.select("id", "first.*").write.mode("overwrite").parquet(path)
        outcomes = insert_records(spark.read.parquet(path).drop("id"), stored)
        new_events(outcomes, run_time).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/stored_events", batch_id))

    arriving = spark.readStream.schema(candidates.schema).parquet(f"{out_dir}/candidates").drop(BATCH)
    first = arriving.groupBy(event_id().alias("id")).agg(F.min_by(F.struct(*arriving.columns), F.struct(*CANDIDATE_ORDER)).alias("first"))
    query = first.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_first_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def _latest(spark: SparkSession, path: str, *key: str) -> DataFrame:
    """The row that the latest batch wrote for each key, `id` by default."""
    written = spark.read.parquet(path)
    columns = [c for c in written.columns if c != BATCH]
    return written.groupBy(*(key or ["id"])).agg(F.max_by(F.struct(*columns), BATCH).alias("t")).select("t.*")


def stream_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events that an ingestion stream stored: of each, the row that comes first in candidate order."""
    return _latest(spark, f"{out_dir}/stored_events")


def run_totals_stream(spark: SparkSession, landing: str, events_schema: T.StructType, out_dir: str,
                      files_per_batch: int = 1, state_partitions: int = 16) -> DataFrame:
    """Per-aircraft monthly downtime totals kept current as stored events land.

    The streaming aggregation keeps its state in the checkpoint (one row per
    aircraft and month, with no watermark, so late events still count). Each
    batch writes the groups it changed; the latest row of a group counts.

    Every batch opens and writes each partition of the state, so there are no
    more than `state_partitions` of them; a checkpoint keeps the number it began with.
    """
    root = f"{out_dir}/totals"
    stream = spark.readStream.schema(events_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    totals = downtime_by_aircraft_month(stream)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: changed.write.mode("overwrite").parquet(_batch_path(root, batch_id)))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
    )
    # A stream takes over the session's settings when it starts.
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), state_partitions)))
    try:
        query = writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)
    query.awaitTermination()
    if read_if_written(spark, root) is None:
        return spark.createDataFrame([], totals.schema)
    return _latest(spark, root, "aircraft_id", "month")


def run_missing_reports_stream(spark: SparkSession, events: DataFrame, interruptions: DataFrame, out_dir: str) -> DataFrame:
    """Stored events that no interruption report covers, kept current while both arrive in any order.

    `events` and `interruptions` are streams. Both go into one state, by day,
    registration and chapter: whether a report has arrived, and the events. As
    either may come years after the other, nothing expires. Each batch writes
    the keys it changed, and the latest row of a key counts. Events without a
    day, registration or chapter can't be covered and are left out.
    """
    def keyed(table: DataFrame, day: str, event: Column, covered: bool) -> DataFrame:
        system = strip_leading_zeros(strip_ws(F.col("chapter")))
        rows = table.select(F.col(day).alias("day"), strip_ws(F.col("registration")).alias("tail"), system.alias("system"), event.alias("event"), F.lit(covered).alias("covered"))
        return rows.where("day is not null and tail != '' and system != ''")

    columns = ["id", "operator", "registration", "chapter", "start_date"]
    waiting = keyed(events, "start_date", F.struct(*columns), False)
    reports = keyed(interruptions.where(F.col("problem_type") == "INTER"), "event_date", F.lit(None), True)
    both = waiting.unionByName(reports.withColumn("event", F.col("event").cast(waiting.schema["event"].dataType)))
    keys = both.groupBy("day", "tail", "system").agg(F.max("covered").alias("covered"), F.collect_set("event").alias("events"))
    root = f"{out_dir}/coverage"
    query = (
        keys.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: changed.write.mode("overwrite").parquet(_batch_path(root, batch_id)))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if read_if_written(spark, root) is None:
        return spark.createDataFrame([], waiting.select("event.*").schema)
    return _latest(spark, root, "day", "tail", "system").where("not covered").select(F.inline("events"))


def run_interruption_match_stream(spark: SparkSession, landing: str, interruptions_schema: T.StructType,
                                  link: Linkage, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Pairs of arriving interruption reports with Azul and KLM rows.

    A stream-static join against the normalized rows; the file sink with its
    checkpoint commits each batch exactly once.
    """
    events = link.events("azul").unionByName(link.events("klm"))
    stream = spark.readStream.schema(interruptions_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    scanned = scan_interruptions(stream, None, list(link.codes.values()))
    pairs = pair_by_day_registration_chapter(events, scanned, link.codes)
    sink = f"{out_dir}/pairs"
    query = (
        pairs.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)
