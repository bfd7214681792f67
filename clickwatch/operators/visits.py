"""Visits and sequences of events: what users do between pauses, and in which order.

Both start from one row for each user and second.  Users who never pause have visits as long as the input, so
nothing here orders a whole visit in one task: running values are put together from hours and the seconds in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.functions.timecols import trunc_seconds
from clickwatch.operators.events import with_window
from clickwatch.operators.measures import measures_from_stats, count_seconds

KINDS = ("display", "click")
SLICE = 300


def _latest(seconds: DataFrame, found: dict[str, Column], inclusive: bool) -> DataFrame:
    """Add the largest value so far of each column in ``found``, for each user in order of ``ts``.

    ``inclusive`` says whether a second's own value counts.  Only hours of a user and seconds of an hour are ordered.
    """
    hourly = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy("uid", "hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    hours = seconds.groupBy("uid", "hour").agg(*[F.max(value).alias(f"{name}_") for name, value in found.items()])
    carried = hours.select("uid", "hour", *[F.max(f"{name}_").over(hourly).alias(f"{name}_") for name in found])
    latest = {name: F.coalesce(F.max(value).over(in_hour), F.col(f"{name}_")) for name, value in found.items()}
    return seconds.join(carried, ["uid", "hour"]).withColumns(latest).drop(*carried.columns[2:])


def visit_measures(events: DataFrame, pause: int = 1800) -> DataFrame:
    """Counts and measures for each visit of a user, by the documented rules for windows.

    A visit ends when the user shows no event for more than ``pause`` seconds.  It runs from ``visit_start`` to
    ``visit_end``, the times of its first and last event.  Gaps and delays reach back to clicks and displays of the same
    visit only.  Events without a user are left out.
    """
    # Stored, since every running value reads it again.
    seconds = stored(count_seconds(events), "user-seconds").withColumn("hour", trunc_seconds(F.col("ts"), 3600))
    click, display = F.when(F.col("n_click") > 0, F.col("ts")), F.when(F.col("n_display") > 0, F.col("ts"))
    seconds = _latest(seconds, {"before": F.col("ts"), "last_click": click}, inclusive=False)
    first = F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > pause), F.col("ts"))
    seconds = _latest(seconds, {"start": first, "last_display": display}, inclusive=True)
    gap = F.when((F.col("n_click") > 0) & (F.col("last_click") >= F.col("start")), F.col("ts") - F.col("last_click"))
    delay = F.when((F.col("n_click") > 0) & (F.col("last_display") >= F.col("start")), F.col("ts") - F.col("last_display"))
    visits = seconds.groupBy("uid", F.timestamp_seconds("start").alias("window_start")).agg(
        F.timestamp_seconds(F.max("ts")).alias("window_end"),
        F.sum("n_click").alias("clicks"),
        F.sum("n_display").alias("displays"),
        F.min(click).alias("first_click"),
        F.max(click).alias("last_click"),
        F.coalesce(F.sum(gap * gap), F.lit(0)).alias("sq_gap_sum"),
        F.sum(F.col("n_click") * delay).alias("doc_delay_sum"),
        F.sum(F.when(delay.isNotNull(), F.col("n_click"))).alias("doc_delay_count"),
    )
    names = {"window_start": "visit_start", "window_end": "visit_end"}
    return measures_from_stats(visits, mode="documented").withColumnsRenamed(names)


def event_patterns(events: DataFrame, pattern: tuple[str, ...] = ("display", "click", "click"), within: int = 10) -> DataFrame:
    """Where a user's events follow a pattern in at most ``within`` seconds.

    ``pattern`` lists displays and clicks in order; other events may stand between them.  One row for each second in
    which a match starts, with the earliest second in which it can end.  In the same second, displays come before clicks.

    Matches are short, so each slice of time is searched by itself, together with the ``within`` seconds after it.
    """
    if not pattern or set(pattern) - set(KINDS):
        raise ValueError(f"a pattern needs one or more of {KINDS}, not {pattern!r}")
    # More events of a kind than the pattern has steps of it can't change what matches in a second.
    counts = (F.least(f"n_{kind}", F.lit(pattern.count(kind))).cast("int") for kind in KINDS)
    kinds = F.concat(*[F.array_repeat(F.lit(kind), n) for kind, n in zip(KINDS, counts, strict=True)])
    length = max(within, SLICE)
    seconds = count_seconds(events).withColumn("time", F.timestamp_seconds("ts"))
    placed = with_window(seconds, "time", length + within, length)
    steps = placed.select("uid", "window_start", "ts", F.posexplode(kinds).alias("place", "kind"))
    later = Window.partitionBy("uid", "window_start").orderBy(F.desc("ts"), F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    # From the last step back to the first: when the rest of the pattern can end at the earliest.
    steps = steps.withColumn("end", F.when(F.col("kind") == pattern[-1], F.col("ts")))
    for kind in reversed(pattern[:-1]):
        steps = steps.withColumn("end", F.when(F.col("kind") == kind, F.min("end").over(later)))
    own = F.col("ts") < F.unix_seconds("window_start") + length
    ends = steps.where(own & (F.col("end") - F.col("ts") <= within)).groupBy("uid", "window_start", "ts").agg(F.min("end").alias("end_ts"))
    return ends.select("uid", F.col("ts").alias("start_ts"), "end_ts")
