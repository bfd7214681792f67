"""Windows on a stream, closed as time goes on.

The watermark is the latest time seen so far, less the delay that late events are allowed.  A window closes with the
micro-batch whose events bring the watermark to its end, and is written once.  An event that comes later is left out
of the windows that have closed already, and still counts in the others.

Holding every event of every open window in memory would limit the stream to what its executors can hold.  Instead,
events are filed by hour, once however many windows overlap, and a micro-batch reads the hours of the windows that it
closes.  All that is carried from one micro-batch to the next is the latest time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickwatch.config import DEFAULT_PROFILE, Profile
from clickwatch.functions.timecols import seconds_of, trunc_seconds
from clickwatch.operators.events import with_window
from clickwatch.operators.measures import window_stats
from clickwatch.sources.topics import COORDINATES
from clickwatch.storage import folder_numbers, shuffle_partitions
from clickwatch.streaming.batch_tables import keep_latest, latest_before, read_batches, write_batch

HOUR = 3600
#: Files of filed events for one task, some 350,000 events.
TASK_BYTES = 4 * 2**20
LATE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, uid string, ts bigint, missed_windows int, first_missed timestamp"
)


def _hours(spark: SparkSession, path: str, start: int | None, end: int | None = None) -> list[str]:
    """The folders of the hours that hold events placed from ``start`` to before ``end``; None is no bound."""
    hours = [h for h in folder_numbers(spark, path, "hour") if (start is None or h > start - HOUR) and (end is None or h < end)]
    return [f"{path}/hour={h}" for h in hours]


def _filed(spark: SparkSession, path: str, schema: str, start: int | None, end: int | None = None) -> DataFrame:
    """Events placed from ``start`` to before ``end``."""
    hours = _hours(spark, path, start, end)
    if not hours:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*hours)
    rows = rows if start is None else rows.where(F.col("placed") >= start)
    return rows if end is None else rows.where(F.col("placed") < end)


def window_writer(
    events: DataFrame,
    path: str,
    close: Callable[[DataFrame, int], None],
    profile: Profile = DEFAULT_PROFILE,
    key: str = "uid",
    window_time: str = "event_time",
) -> DataStreamWriter:
    """The stream writer that hands each window to ``close`` once, when the watermark reaches its end.

    ``close`` gets the sums by key and window from which all measures follow (see ``window_stats``), for the windows
    that close with a micro-batch, and the number of that micro-batch.  ``events`` is a stream of decoded events; copies
    of one count once.  ``window_time`` names the column that places events in windows.  The caller sets checkpoint
    and trigger; the folder ``path`` belongs to one checkpoint.
    """
    spark = events.sparkSession
    filed, state = f"{path}/events", f"{path}/latest"
    schema = f"topic string, kafka_partition int, kafka_offset bigint, {key} string, ts bigint, is_click boolean, placed bigint"
    schema += ", hour bigint, batch bigint"

    def sums_between(before: int | None, latest: int) -> DataFrame:
        """The sums of the windows that close when the latest time moves on from ``before``."""
        end = latest - profile.max_delay_s
        closed = None if before is None else before - profile.max_delay_s
        start = None if closed is None else closed - profile.size
        known = _filed(spark, filed, schema, start, end)
        partitions = shuffle_partitions(spark, _hours(spark, filed, start, end), TASK_BYTES)
        # Copies agree in every column, so they meet in one partition.
        known = known.select(*COORDINATES, key, "ts", "is_click", "placed").repartition(partitions, key, "ts").distinct()
        if window_time == "event_time":
            sums = window_stats(known, key, profile.size, profile.slide, partitions=partitions)
        else:
            known = known.withColumn("arrival", F.timestamp_seconds("placed"))
            sums = window_stats(known, key, profile.size, profile.slide, "arrival", partitions)
        due = sums.where(F.unix_seconds("window_end") <= end)
        return due if closed is None else due.where(F.unix_seconds("window_end") > closed)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*COORDINATES, key, "ts", "is_click", seconds_of(F.col(window_time)).alias("placed"))
        rows = rows.withColumn("hour", trunc_seconds(F.col("placed"), HOUR))
        write_batch(rows.hint("rebalance", "hour"), filed, batch_id, partition_by=("hour",))
        before = latest_before(spark, state, batch_id)
        latest = _filed(spark, filed, schema, before).agg(F.max("placed")).first()[0]
        latest = before if latest is None else latest
        if latest is None:
            return
        if latest != before:
            close(sums_between(before, latest), batch_id)
        keep_latest(spark, state, batch_id, latest)

    return events.writeStream.foreachBatch(step)


def late_writer(events: DataFrame, path: str, profile: Profile = DEFAULT_PROFILE) -> DataStreamWriter:
    """The stream writer that reports the events which ``window_writer`` leaves out of some of their windows.

    ``events`` is a stream of decoded events, each once.  The caller sets checkpoint and trigger; the folder ``path``
    belongs to one checkpoint.
    """
    spark = events.sparkSession

    def report(batch: DataFrame, batch_id: int) -> None:
        before = latest_before(spark, f"{path}/latest", batch_id)
        new = batch.agg(F.max("ts")).first()[0]
        if before is not None:
            closed = before - profile.max_delay_s
            old = batch.where(F.col("ts") < closed).select(*COORDINATES, "uid", "ts", "event_time")
            missed = with_window(old, "event_time", profile.size, profile.slide).where(F.unix_seconds("window_end") <= closed)
            late = missed.groupBy(*COORDINATES, "uid", "ts").agg(
                F.count("*").cast("int").alias("missed_windows"), F.min("window_start").alias("first_missed")
            )
            write_batch(late, f"{path}/late", batch_id)
        latest = max((t for t in (before, new) if t is not None), default=None)
        if latest is not None:
            keep_latest(spark, f"{path}/latest", batch_id, latest)

    return events.writeStream.foreachBatch(report)


def read_late(spark: SparkSession, path: str) -> DataFrame:
    """The late events that ``late_writer`` has reported so far."""
    return read_batches(spark, f"{path}/late", LATE_SCHEMA).drop("batch")
