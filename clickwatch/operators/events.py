"""Live events: decoding, validation, classification and window assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.decode import REASONS, with_decoded
from clickwatch.sources.topics import COORDINATES, distinct_records

EVENT_COLUMNS = [
    "topic",
    "kafka_partition",
    "kafka_offset",
    "uid",
    "event_type",
    "ts",
    "event_time",
    "ip",
    "impression_id",
    "is_click",
]


def is_click(event_type: Column) -> Column:
    """A click is exactly the text ``click``; anything else counts as a display."""
    return F.coalesce(event_type == F.lit("click"), F.lit(False))


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with its reject ``reason`` (null when valid) and event fields.

    The heavy ``value`` and ``msg_key`` columns are dropped here, so that
    later shuffles move only the narrow decoded fields.
    """
    decoded = with_decoded(records)
    return decoded.select(
        *COORDINATES,
        "broker_ts",
        "reason",
        "uid",
        "event_type",
        "ts",
        "ip",
        "impression_id",
    )


EVENT_FIELDS = ("broker_ts", "uid", "event_type", "ts", "ip", "impression_id")


def live_events(
    records: DataFrame,
    fields: tuple[str, ...] | None = None,
    cluster_by: tuple[str, ...] | None = None,
    partitions: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Valid events, one per distinct record.

    ``fields`` narrows the decoded columns kept (the coordinates and
    ``is_click`` are always kept), so the de-duplication shuffle moves only
    what the caller reads.  ``cluster_by`` hash-partitions the events on
    those columns before de-duplicating: copies of a record agree on every
    column, so they meet in one partition, and a following aggregation on the
    same columns (the per-second compaction of the measures) needs no
    shuffle of its own.  Both keep hash tables in memory, so ``partitions``
    should grow with the records; by default, Spark's settings decide.
    ``once=False`` leaves copies of a record in, for results that don't
    depend on how often an event occurs, and so needs no shuffle.
    """
    valid = decode_records(records).where(F.col("reason").isNull()).withColumn("is_click", is_click(F.col("event_type")))
    keep = [c for c in (fields or EVENT_FIELDS) if c not in COORDINATES]
    narrow = valid.select(*COORDINATES, *keep, "is_click")
    if cluster_by:
        narrow = narrow.repartition(partitions, *cluster_by) if partitions else narrow.repartition(*cluster_by)
    out = distinct_records(narrow) if once else narrow
    if "ts" in keep:
        out = out.withColumn("event_time", F.timestamp_seconds(F.col("ts")))
    return out


def decode_messages(records: DataFrame) -> DataFrame:
    """The typed live events in the published column order."""
    return live_events(records).select(*EVENT_COLUMNS)


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with raw bytes and the first reason that applies."""
    decoded = with_decoded(records).where(F.col("reason").isNotNull())
    rejected = decoded.select(*COORDINATES, "broker_ts", "value", "reason")
    return distinct_records(rejected)


def decode_strict(records: DataFrame) -> DataFrame:
    """Decode, failing the job when any record is invalid.

    The check runs as its own pass before anything is returned, so a failure
    leaves no output behind.  The error names the coordinates of an invalid
    record.
    """
    bad = (
        with_decoded(records)
        .where(F.col("reason").isNotNull())
        .select(*COORDINATES, "reason")
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise ValueError(
            "invalid record at topic=%s kafka_partition=%s kafka_offset=%s: %s"
            % (row["topic"], row["kafka_partition"], row["kafka_offset"], row["reason"])
        )
    return decode_messages(records)


def classify_events(events: DataFrame) -> DataFrame:
    """0/1 click and display indicators; every non-click is a display."""
    click = F.col("is_click").cast("int")
    return events.select(
        *COORDINATES,
        "uid",
        "ts",
        click.alias("is_click"),
        (F.lit(1) - click).alias("is_display"),
    )


def click_events(events: DataFrame) -> DataFrame:
    """Only clicks, whichever topic carried them."""
    return events.where(F.col("is_click")).select(
        *COORDINATES, "uid", "ts", "event_time", "ip", "impression_id"
    )


def topic_payload_mismatch(events: DataFrame) -> DataFrame:
    """Events whose payload kind disagrees with the topic that carried them."""
    mismatch = ((F.col("topic") == "clicks") & ~F.col("is_click")) | (
        (F.col("topic") == "displays") & F.col("is_click")
    )
    return events.where(mismatch).select(*COORDINATES, "uid", "event_type", "ts")


def with_window(df: DataFrame, time_col: str, size: int, slide: int) -> DataFrame:
    """One row per (row, window containing its time), with window bounds.

    Windows are ``[s, s + size)`` for multiples ``s`` of ``slide`` since the
    epoch.  Spark plans this as an Expand inside the scan's code-generated
    stage, so no shuffle is added.
    """
    w = F.window(F.col(time_col), f"{size} seconds", f"{slide} seconds")
    return (
        df.withColumn("__w", w)
        .withColumns({"window_start": F.col("__w.start"), "window_end": F.col("__w.end")})
        .drop("__w")
    )


def sliding_windows(events: DataFrame, size: int = 1800, slide: int = 300) -> DataFrame:
    """Each event once per window that contains its event time."""
    return with_window(events, "event_time", size, slide).select(
        *COORDINATES, "uid", "is_click", "ts", "window_start", "window_end"
    )


__all__ = [
    "EVENT_COLUMNS",
    "REASONS",
    "classify_events",
    "click_events",
    "decode_messages",
    "decode_records",
    "decode_strict",
    "is_click",
    "live_events",
    "quarantine",
    "sliding_windows",
    "topic_payload_mismatch",
    "with_window",
]
