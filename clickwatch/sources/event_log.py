"""Generic event logs mapped onto ad events.

A generic log has ``user_id``, a ``ts`` TIMESTAMP_NTZ in UTC and an
``event_type``.  ``click`` rows are clicks; every other row, a null type
included, counts as a display.  Rows without a user or a time are skipped;
repeated rows all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.timecols import ntz_seconds_of


def events_from_log(log: DataFrame) -> DataFrame:
    secs = ntz_seconds_of(F.col("ts"))
    base = log.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return base.select(
        F.col("user_id").cast("string").alias("uid"),
        F.col("event_type"),
        secs.alias("ts"),
        F.timestamp_seconds(secs).alias("event_time"),
        F.lit(None).cast("string").alias("ip"),
        F.col("event_id").cast("string").alias("impression_id"),
        F.coalesce(F.col("event_type") == "click", F.lit(False)).alias("is_click"),
    )
