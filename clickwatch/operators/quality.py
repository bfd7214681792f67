"""Data-quality operators for the topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.decode import REASONS
from clickwatch.functions.timecols import hour_start, seconds_between, seconds_of
from clickwatch.operators.events import decode_records
from clickwatch.sources.topics import COORDINATES, distinct_records


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Coordinates read more than once, with the number of copies."""
    per_coord = records.groupBy(*COORDINATES).agg(
        F.first("broker_ts").alias("broker_ts"), F.count(F.lit(1)).alias("copies")
    )
    return per_coord.where(F.col("copies") >= 2)


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Producer retries: records whose payload equals an earlier record's on the same topic.

    Payloads are grouped by their SHA-256 digest and length instead of the
    raw bytes, so the shuffle moves 40 bytes per record rather than payloads
    of several kilobytes.  The first record of a group is the least
    ``(broker_ts, kafka_partition, kafka_offset)``.
    """
    keyed = distinct_records(
        records.where(F.length("value") > 0).select(
            *COORDINATES,
            "broker_ts",
            F.sha2(F.col("value"), 256).alias("digest"),
            F.length("value").alias("size"),
        )
    )
    first = keyed.groupBy("topic", "digest", "size").agg(
        F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("orig"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 1)
    joined = keyed.join(first, ["topic", "digest", "size"])
    is_later = (F.col("kafka_partition") != F.col("orig.kafka_partition")) | (
        F.col("kafka_offset") != F.col("orig.kafka_offset")
    )
    return joined.where(is_later).select(
        *COORDINATES,
        F.col("orig.kafka_partition").alias("orig_partition"),
        F.col("orig.kafka_offset").alias("orig_offset"),
    )


def message_quality_report(records: DataFrame) -> DataFrame:
    """Hourly counts per topic: rows read, records, re-reads, valid events and rejects by reason."""
    decoded = decode_records(records)
    # Copies of a record agree on broker time and reason, so grouping by them
    # as well keeps one group per record and stays a hash aggregation.
    per_record = decoded.groupBy(*COORDINATES, "broker_ts", "reason").agg(F.count(F.lit(1)).alias("copies"))
    hour = hour_start(seconds_of(F.col("broker_ts")))
    reason_counts = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    out = per_record.groupBy("topic", hour.alias("hour")).agg(
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        *reason_counts,
    )
    return out.select(
        "topic",
        "hour",
        "rows_read",
        "records",
        (F.col("rows_read") - F.col("records")).alias("reread_rows"),
        "valid",
        *REASONS,
    )


def ingest_lag_report(events: DataFrame) -> DataFrame:
    """Per topic and arrival hour: how late events reach the broker."""
    lag = seconds_between(F.col("ts"), F.col("broker_ts"))
    hour = hour_start(seconds_of(F.col("broker_ts")))
    return events.withColumn("lag_s", lag).groupBy("topic", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > 5).alias("over_5s"),
        F.count_if(F.col("lag_s") > 3600).alias("over_1h"),
    )


def late_events(events: DataFrame, max_delay_s: int = 5, size: int = 1800, slide: int = 300) -> DataFrame:
    """Events later than the out-of-order bound allows, and how many of their windows closed.

    The watermark an event meets is the largest event time among events that
    arrived strictly before it (order: ``broker_ts``, then coordinates),
    minus the bound.  The running maximum is a three-level prefix scan, so no
    ordering holds more than one arrival millisecond of events:

    * over earlier arrival seconds: a table with one row per second;
    * over earlier milliseconds of the same second: at most 1,000 rows;
    * over earlier events of the same millisecond.
    """
    micros = F.unix_micros(F.col("broker_ts"))
    ev = events.withColumns(
        {
            "__ms": F.floor(micros / F.lit(1000)).cast("long"),
            "__s": F.floor(micros / F.lit(1_000_000)).cast("long"),
        }
    )
    per_ms = ev.groupBy("__s", "__ms").agg(F.max("ts").alias("__mx_ms"))
    per_s = per_ms.groupBy("__s").agg(F.max("__mx_ms").alias("__mx_s"))
    before_s = per_s.select(
        "__s", F.max("__mx_s").over(Window.orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)).alias("__b_s")
    )
    before_ms = per_ms.select(
        "__s",
        "__ms",
        F.max("__mx_ms")
        .over(Window.partitionBy("__s").orderBy("__ms").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__b_ms"),
    )
    in_ms = Window.partitionBy("__ms").orderBy("broker_ts", *COORDINATES).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = (
        ev.withColumn("__b_ev", F.max("ts").over(in_ms))
        .join(before_ms, ["__s", "__ms"])
        .join(before_s, "__s")
    )
    top = F.greatest(F.col("__b_s"), F.col("__b_ms"), F.col("__b_ev"))
    wm = (top - F.lit(max_delay_s)).alias("watermark")
    late = with_prev.select(*COORDINATES, "uid", "ts", wm).where(F.col("ts") < F.col("watermark"))
    first_start = F.col("ts") - F.pmod(F.col("ts"), F.lit(slide))
    n_windows = -(-size // slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n_windows - 1)), lambda k: first_start - k * slide)
    missed = F.size(
        F.filter(starts, lambda s: (s + size <= F.col("watermark")) & (s + size > F.col("ts")))
    ).cast("int")
    return late.select(
        *COORDINATES,
        "uid",
        "ts",
        "watermark",
        (F.col("watermark") - F.col("ts")).alias("lateness_s"),
        missed.alias("missed_windows"),
    )
