"""Displays that no click answered in time, reported while the stream goes on.

Joining the two kinds of events on a stream would match every display of a busy robot with all its clicks.
Instead, events are filed by the hour in which they arrived.  A display is due once a later event shows that its
time is over.  Each micro-batch judges the displays that have just become due, and reads only the hours around them.
All that is carried from one micro-batch to the next is the latest time of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickwatch.functions.timecols import seconds_of, trunc_seconds
from clickwatch.operators.clicks import unanswered_displays
from clickwatch.sources.topics import COORDINATES
from clickwatch.storage import exists
from clickwatch.streaming.batch_tables import keep_latest as _keep_latest
from clickwatch.streaming.batch_tables import latest_before, read_batches, write_batch

HOUR = 3600
REPORT_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, uid string, impression_id string, ts bigint, broker_ts timestamp"
REPORT_COLUMNS = [*COORDINATES, "uid", "impression_id", "ts", "broker_ts"]
ARRIVAL_SCHEMA = f"{REPORT_SCHEMA}, is_click boolean, hour bigint, batch bigint"


def _arrivals(spark: SparkSession, path: str, spans: list[tuple[int, int]]) -> DataFrame:
    """Events of all hours that the ``spans`` of seconds touch."""
    hours = sorted({hour for start, end in spans for hour in range(start - start % HOUR, end + 1, HOUR)})
    folders = [folder for folder in (f"{path}/hour={hour}" for hour in hours) if exists(spark, folder)]
    return spark.read.schema(ARRIVAL_SCHEMA).option("basePath", path).parquet(*folders)


def unanswered_writer(events: DataFrame, out: str, wait_s: int = 1800) -> DataStreamWriter:
    """The stream writer that reports each display without a click within ``wait_s`` of its arrival, once.

    ``events`` is a stream of decoded events, each once (``landed_events``).  A display is reported with the first
    micro-batch that holds an event arriving more than ``wait_s`` after it; ``unanswered_displays`` says what answers
    a display.  Event times don't hold anything up or drop it.  A display that lags behind other partitions by more
    than ``wait_s`` is judged at once, by the clicks that have come so far.  The caller sets checkpoint and
    trigger; the folder ``out`` belongs to one checkpoint.
    """
    spark = events.sparkSession
    arrivals, state = os.path.join(out, "arrivals"), os.path.join(out, "latest")
    wait = wait_s * 1_000_000

    def report(batch: DataFrame, batch_id: int) -> None:
        hour = trunc_seconds(seconds_of(F.col("broker_ts")), HOUR).alias("hour")
        rows = batch.where(F.col("broker_ts").isNotNull()).select(*REPORT_COLUMNS, "is_click", hour).persist()
        hours = rows.groupBy("hour").agg(F.max(F.unix_micros("broker_ts"))).collect()
        before = latest_before(spark, state, batch_id)
        if hours:
            write_batch(rows.hint("rebalance", "hour"), arrivals, batch_id, partition_by=("hour",))
            latest = max([last for _, last in hours] + ([] if before is None else [before]))
            due_at = F.unix_micros("broker_ts") + wait
            due, spans = due_at < latest, [(start - wait_s, start + HOUR + wait_s) for start, _ in hours]
            if before is not None:
                due &= (F.col("batch") == batch_id) | (due_at >= before)
                spans.append((before // 1_000_000 - 2 * wait_s, before // 1_000_000 + wait_s))
            known = _arrivals(spark, arrivals, spans)
            found = unanswered_displays(known.where(~F.col("is_click") & due).select(REPORT_COLUMNS), known.where("is_click"), wait_s)
            write_batch(found, os.path.join(out, "unanswered"), batch_id)
            before = latest
        if before is not None:
            _keep_latest(spark, state, batch_id, before)
        rows.unpersist()

    return events.writeStream.foreachBatch(report)


def read_unanswered(spark: SparkSession, out: str) -> DataFrame:
    """The displays that ``unanswered_writer`` has reported so far."""
    return read_batches(spark, os.path.join(out, "unanswered"), REPORT_SCHEMA).drop("batch")
