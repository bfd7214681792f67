"""Event time for stateful steps of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFTED_TIME = "__shifted_time"


def time_shift(slide: int) -> int:
    """Seconds added to event times on a stream: the least multiple of ``slide`` >= 2^31.

    Spark's event-time watermark starts at the epoch, so an event before
    1970 would count as late even in the first micro-batch.  Shifting every
    accepted time (a signed 32-bit second) past the epoch by a multiple of
    the slide keeps window alignment, and bounds are shifted back on output.
    """
    return -(-(2**31) // slide) * slide


def watermarked(events: DataFrame, max_delay_s: int, slide: int, window_time: str = "event_time") -> DataFrame:
    micros = F.unix_micros(window_time) + F.lit(time_shift(slide) * 1_000_000)
    shifted = events.withColumn(SHIFTED_TIME, F.timestamp_micros(micros))
    return shifted.withWatermark(SHIFTED_TIME, f"{max_delay_s} seconds")
