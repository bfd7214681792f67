"""Landing of topic records: each one reaches its table once, however late it comes.

No watermark takes part, so a topic or partition may lag behind the others by any time.  What tells a first
copy from a re-read one is the record's offset.  Within a topic partition offsets only grow, so a record above
the highest offset that has landed is new.  Only the others, re-read or out of order, are compared with the
records of their day that have landed already.  The state between micro-batches is one offset for each topic
partition.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickwatch.functions.decode import with_decoded
from clickwatch.functions.timecols import minute_start, seconds_of, utc_date
from clickwatch.operators.events import is_click
from clickwatch.sources.topics import COORDINATES
from clickwatch.storage import exists
from clickwatch.streaming.batch_tables import read_batches, write_batch

_COORDINATES = "topic string, kafka_partition int, kafka_offset bigint"
EVENT_SCHEMA = f"{_COORDINATES}, broker_ts timestamp, uid string, event_type string, ts bigint, ip string, impression_id string"
QUARANTINE_SCHEMA = f"{_COORDINATES}, broker_ts timestamp, value binary, reason string"
RECORD_SCHEMA = f"{_COORDINATES}, broker_ts timestamp, value binary"
RATE_SCHEMA = "topic string, minute timestamp, rows_read bigint, records bigint, valid bigint"
#: Each table's columns, and the day that its folders go by.
TABLES = {
    "events": (EVENT_SCHEMA, "event_date"),
    "quarantine": (QUARANTINE_SCHEMA, "arrival_date"),
    "records": (RECORD_SCHEMA, "arrival_date"),
}


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _decoded(batch: DataFrame) -> DataFrame:
    bad = F.col("reason").isNotNull()
    day = F.when(bad, utc_date(seconds_of(F.col("broker_ts")))).otherwise(utc_date(F.col("ts")))
    table = F.when(bad, "quarantine").otherwise("events")
    rows = with_decoded(batch).withColumns({"value": F.when(bad, F.col("value")), "day": day, "table": table})
    return rows.select("table", "day", *dict.fromkeys(_names(EVENT_SCHEMA) + _names(QUARANTINE_SCHEMA)))


def _raw(batch: DataFrame) -> DataFrame:
    day = utc_date(seconds_of(F.col("broker_ts")))
    return batch.select(F.lit("records").alias("table"), day.alias("day"), *_names(RECORD_SCHEMA))


class _Offsets:
    """The highest landed offset of each topic partition, kept with the tables."""

    def __init__(self, path: str):
        self.path, self.batch, self.highest = path, -1, {}

    def before(self, spark: SparkSession, batch_id: int) -> dict[tuple[str, int], int]:
        if self.batch != batch_id - 1 or not self.highest:
            stored = read_batches(spark, self.path, _COORDINATES).where(F.col("batch") < batch_id)
            rows = stored.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset")).collect()
            self.highest = {(topic, partition): offset for topic, partition, offset in rows}
        return self.highest

    def add(self, landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        rows = landed.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset")).collect()
        new = {(topic, partition): max(offset, self.highest.get((topic, partition), offset)) for topic, partition, offset in rows}
        write_batch(spark.createDataFrame([(*k, v) for k, v in new.items()], _COORDINATES).coalesce(1), self.path, batch_id)
        self.highest, self.batch = self.highest | new, batch_id


def _first_copies(rows: DataFrame, highest: dict[tuple[str, int], int], out: str, batch_id: int) -> DataFrame:
    """The distinct ``rows`` without those that earlier micro-batches landed."""
    if not highest:
        return rows
    spark = rows.sparkSession
    known = spark.createDataFrame([(*k, v) for k, v in highest.items()], "topic string, kafka_partition int, highest bigint")
    marked = rows.join(F.broadcast(known), ["topic", "kafka_partition"], "left")
    again = F.coalesce(F.col("kafka_offset") <= F.col("highest"), F.lit(False))
    old = marked.where(again).drop("highest")
    days = old.select("table", "day").distinct().collect()
    landed = []
    for table, day in days:
        schema, by = TABLES[table]
        folder = f"{out}/{table}/{by}={day}"
        if exists(spark, folder):
            landed.append(read_batches(spark, folder, schema).where(F.col("batch") < batch_id).select(COORDINATES))
    new = marked.where(~again).drop("highest")
    if not landed:
        return new.unionByName(old)
    return new.unionByName(old.join(reduce(DataFrame.union, landed), COORDINATES, "left_anti"))


def _rates(read: DataFrame, landed: DataFrame) -> DataFrame:
    minute = minute_start(seconds_of(F.col("broker_ts"))).alias("minute")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = read.select("topic", minute, F.col("reads").alias("rows_read"), none.alias("records"), none.alias("valid"))
    valid = F.when(F.col("table") == "events", one).otherwise(none).alias("valid")
    records = landed.select("topic", minute, none.alias("rows_read"), one.alias("records"), valid)
    return rows.unionByName(records).groupBy("topic", "minute").agg(*[F.sum(c).alias(c) for c in ("rows_read", "records", "valid")])


def _writer(records: DataFrame, out: str, shape: Callable[[DataFrame], DataFrame], tables: tuple[str, ...]) -> DataStreamWriter:
    spark = records.sparkSession
    for table in tables:  # readers can start before the first record lands
        schema, by = TABLES[table]
        empty = spark.createDataFrame([], f"{schema}, {by} date, batch bigint")
        empty.write.mode("append").partitionBy(by, "batch").parquet(os.path.join(out, table))
    offsets = _Offsets(os.path.join(out, "offsets"))

    def land(batch: DataFrame, batch_id: int) -> None:
        shaped = shape(batch)
        # Copies are alike in every column.  They meet by their coordinates, so a comparison with landed records moves only those.
        read = shaped.repartition(*COORDINATES).groupBy(shaped.columns).agg(F.count("*").alias("reads")).persist()
        landed = _first_copies(read, offsets.before(spark, batch_id), out, batch_id).persist()
        for table in tables:
            schema, by = TABLES[table]
            rows = landed.where(F.col("table") == table).select(*_names(schema), F.col("day").alias(by))
            write_batch(rows.hint("rebalance", by), os.path.join(out, table), batch_id, partition_by=(by,))
        write_batch(_rates(read, landed).coalesce(1), os.path.join(out, "rates"), batch_id)
        offsets.add(landed, batch_id)
        landed.unpersist()
        read.unpersist()

    return records.writeStream.foreachBatch(land)


def landing_writer(records: DataFrame, out: str) -> DataStreamWriter:
    """The stream writer that decodes each record once, for all jobs that read it.

    The table ``events`` takes valid records by event date, ``quarantine`` takes the others by arrival date,
    with their raw bytes and the first reason that applies, and ``rates`` counts both by topic and minute of
    arrival.  The caller sets checkpoint and trigger; the folder ``out`` belongs to one checkpoint.
    """
    return _writer(records, out, _decoded, ("events", "quarantine"))


def record_writer(records: DataFrame, out: str) -> DataStreamWriter:
    """The stream writer of raw records, each once, in the table ``records`` by arrival date."""
    return _writer(records, out, _raw, ("records",))


def landed_events(spark: SparkSession, out: str, stream: bool = True) -> DataFrame:
    """The events that ``landing_writer`` has written, as a stream or a table."""
    reader = spark.readStream if stream else spark.read
    rows = reader.schema(f"{EVENT_SCHEMA}, event_date date, batch bigint").parquet(os.path.join(out, "events"))
    return rows.drop("batch").withColumns({"event_time": F.timestamp_seconds("ts"), "is_click": is_click(F.col("event_type"))})


def landed_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of ``quarantine`` or ``records``."""
    return spark.read.schema(f"{TABLES[table][0]}, arrival_date date, batch bigint").parquet(os.path.join(out, table)).drop("batch", "arrival_date")


def ingest_rates(spark: SparkSession, out: str) -> DataFrame:
    """Rows read, distinct records and valid events of each topic and minute of arrival, over all micro-batches."""
    counts = read_batches(spark, os.path.join(out, "rates"), RATE_SCHEMA)
    return counts.groupBy("topic", "minute").agg(*[F.sum(c).alias(c) for c in ("rows_read", "records", "valid")])
