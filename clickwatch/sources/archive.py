"""The typed event archive: validation, de-duplication and quality counts.

Archive rows have no record identity: whole files were sometimes loaded
twice, so identical rows repeat, and every usable row counts as an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.decode import TS_MAX, TS_MIN
from clickwatch.functions.timecols import utc_date
from clickwatch.operators.events import is_click
from clickwatch.sources.topics import COORDINATES

ARCHIVE_COLUMNS = ["ip", "uid", "event_type", "event_ts", "impression_id"]
DATED_SCHEMA = (
    "event_date date, uid string, event_type string, ts bigint, ip string, impression_id string, "
    "topic string, kafka_partition int, kafka_offset bigint"
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def archive_reason():
    """First reason that makes an archive row unusable, null when usable.

    Millisecond timestamps fall outside the 32-bit range of whole seconds.
    """
    return (
        F.when(F.col("uid").isNull(), F.lit("null_uid"))
        .when(F.col("event_type").isNull(), F.lit("null_event_type"))
        .when(F.col("event_ts").isNull(), F.lit("null_ts"))
        .when(~F.col("event_ts").between(TS_MIN, TS_MAX), F.lit("ts_out_of_range"))
    )


def clean_archive_events(archive: DataFrame) -> DataFrame:
    """Usable archive rows as events, repeats included."""
    usable = archive.where(archive_reason().isNull())
    return usable.select(
        "uid",
        "event_type",
        F.col("event_ts").alias("ts"),
        F.timestamp_seconds(F.col("event_ts")).alias("event_time"),
        "ip",
        "impression_id",
        is_click(F.col("event_type")).alias("is_click"),
    )


def reject_counts(archive: DataFrame) -> dict[str, int]:
    """Unusable archive rows per reason (a handful of reasons, so a tiny result)."""
    rows = archive.groupBy(archive_reason().alias("reason")).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["reason"]: int(r["n"]) for r in rows if r["reason"] is not None}


def archive_quality_report(archive: DataFrame) -> DataFrame:
    """Rows per (UTC day, status): ``ok`` or the reject reason; day is null for rejects."""
    reason = archive_reason()
    status = F.coalesce(reason, F.lit("ok"))
    day = F.when(reason.isNull(), utc_date(F.col("event_ts")))
    return archive.groupBy(day.alias("day"), status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def dedup_archive_events(archive: DataFrame) -> DataFrame:
    """One row per distinct archive row, with the number of identical copies.

    Grouping treats null as equal to null, which is what identical means
    here.
    """
    return archive.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def write_dated_archive(usable: DataFrame, path: str) -> None:
    """Start an archive by event date from usable archive rows, repeats included."""
    _append_by_date(usable, path)


def load_live_events(events: DataFrame, path: str) -> None:
    """Add live events to the archive at ``path``, each under its event date.

    A record is known by its coordinates: what an earlier load added is left out, so a load can be
    repeated, in part or as a whole.
    """
    there = read_dated_archive(events.sparkSession, path).where("topic is not null").select("event_date", *COORDINATES)
    dated = events.withColumn("event_date", utc_date(F.col("ts")))
    _append_by_date(dated.join(there, ["event_date", *COORDINATES], "left_anti"), path)


def read_dated_archive(spark: SparkSession, path: str) -> DataFrame:
    names = [field.split()[0] for field in DATED_SCHEMA.split(", ")]
    return spark.read.schema(DATED_SCHEMA).parquet(path).select(*names)


def _append_by_date(events: DataFrame, path: str) -> None:
    columns = [c for c in ("uid", "event_type", "ts", "ip", "impression_id", *COORDINATES) if c in events.columns]
    dated = events.select(utc_date(F.col("ts")).alias("event_date"), *columns)
    dated.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)
