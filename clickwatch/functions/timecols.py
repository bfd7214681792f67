"""Time-zone independent time expressions.

All event times are whole Unix seconds.  These helpers derive hours, days and
hour buckets with integer arithmetic, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_of(ts: Column) -> Column:
    """Whole Unix seconds of a TIMESTAMP (rounded down)."""
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from the whole Unix seconds ``start`` to the TIMESTAMP ``end``, with its microseconds."""
    return (F.unix_micros(end) - start * F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)


def ntz_seconds_of(ts: Column) -> Column:
    """Whole Unix seconds of a TIMESTAMP_NTZ read as UTC (rounded down)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def trunc_seconds(secs: Column, unit: int) -> Column:
    """Round whole seconds down to a multiple of ``unit``."""
    return secs - F.pmod(secs, F.lit(unit))


def hour_start(secs: Column) -> Column:
    """UTC hour holding ``secs``, as a TIMESTAMP."""
    return F.timestamp_seconds(trunc_seconds(secs, 3600))


def minute_start(secs: Column) -> Column:
    return F.timestamp_seconds(trunc_seconds(secs, 60))


def utc_date(secs: Column) -> Column:
    """UTC calendar date of ``secs``."""
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def hour_bucket(secs: Column) -> Column:
    """UTC hour as text ``yyyy-MM-dd--HH``, the folder name of anomaly lines."""
    hour = F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")
    return F.concat(utc_date(secs).cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))
