"""How single users behave over time: fixed click periods, and sudden changes of the click share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.timecols import trunc_seconds
from clickwatch.operators.events import with_window

PERIODS = (4, 180)


def _periods(batches: Iterator[pa.RecordBatch], size: int, strongest: float) -> Iterator[pa.RecordBatch]:
    low, high = PERIODS
    periods = np.arange(low, high + 1)
    for batch in batches:
        seconds = batch.column("seconds")
        offsets, values = seconds.offsets.to_numpy(), seconds.flatten().to_numpy()
        values = values - np.repeat(batch.column("start").to_numpy(), np.diff(offsets))
        found = []
        for row, (a, b) in enumerate(zip((offsets - offsets[0])[:-1].tolist(), (offsets - offsets[0])[1:].tolist(), strict=True)):
            at = values[a:b]
            clicked = np.zeros(size + 2 * high, bool)
            clicked[at + 1] = True  # one place later, so that the second before the first one exists
            near = clicked.copy()
            near[1:] |= clicked[:-1]
            near[:-1] |= clicked[1:]
            ahead = at[:, None] + 1 + periods
            on = near[ahead].sum(0)
            excess = on - near[ahead + periods // 2].sum(0)
            best = np.lexsort((periods, -clicked[ahead].sum(0), -excess))[0]
            if excess[best] >= strongest * (b - a):
                found.append((row, periods[best], excess[best] / (b - a), b - a))
        if found:
            row, period, strength, clicks = (np.array(x) for x in zip(*found, strict=True))
            kept = batch.take(pa.array(row))
            yield pa.record_batch(
                {
                    **{c: kept.column(c) for c in ("uid", "window_start", "window_end")},
                    "period_s": pa.array(period, pa.int32()),
                    "strength": pa.array(strength, pa.float64()),
                    "click_seconds": pa.array(clicks, pa.int32()),
                }
            )


def periodic_clickers(events: DataFrame, size: int = 1800, slide: int = 300, least: int = 10, strength: float = 0.5) -> DataFrame:
    """User windows whose clicks keep to a fixed period, also with a second of jitter and with clicks missing.

    For each period, count the click seconds that another one follows after it, give or take a second, and
    take away those that one follows after one and a half periods, which chance does as often.  The
    ``strength`` is this excess as a share of all click seconds.  The strongest period counts; of equal ones
    the one with the most exact repeats, then the shortest.

    A window holds at most one row for each of its seconds, so no user is too busy for a task.
    """
    seconds = events.where("is_click").select("uid", "ts").distinct().withColumn("event_time", F.timestamp_seconds("ts"))
    windows = with_window(seconds, "event_time", size, slide).groupBy("uid", "window_start", "window_end").agg(F.collect_list("ts").alias("seconds"))
    busy = windows.where(F.size("seconds") >= least).withColumn("start", F.unix_seconds("window_start"))
    return busy.mapInArrow(
        lambda b: _periods(b, size, strength),
        "uid string, window_start timestamp, window_end timestamp, period_s int, strength double, click_seconds int",
    )


def click_share_changes(events: DataFrame, least: float = 1.36) -> DataFrame:
    """For each user, the second after which the share of clicks among events changed most.

    With n of N events and c of C clicks up to a second, the change there is ``|N c - C n|``; of equal ones the
    earliest counts.  ``strength`` is the change divided by ``sqrt(N C (N - C))``, which steady behaviour brings
    above 1.36 in one case of twenty; ``changed`` says whether it is above ``least``.  Users who only click or
    never do give no row.

    The running counts are put together from hours and the seconds in each hour, so no task orders the whole
    history of a user.
    """
    second = events.groupBy("uid", "ts").agg(F.count("*").alias("n"), F.count_if("is_click").alias("c"))
    second = second.withColumn("hour", trunc_seconds(F.col("ts"), 3600))
    hours = second.groupBy("uid", "hour").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    before = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("uid")
    running = lambda name, over: F.coalesce(F.sum(name).over(over), F.lit(0))
    known = hours.select(
        "uid", "hour", running("n", before).alias("n0"), running("c", before).alias("c0"), F.sum("n").over(whole).alias("N"), F.sum("c").over(whole).alias("C")
    ).where("C > 0 and C < N")
    in_hour = Window.partitionBy("uid", "hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = second.select("uid", "hour", "ts", F.sum("n").over(in_hour).alias("n1"), F.sum("c").over(in_hour).alias("c1"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    steps = counted.join(known, ["uid", "hour"]).select("uid", "ts", "N", "C", (F.col("n0") + F.col("n1")).alias("n_"), (F.col("c0") + F.col("c1")).alias("c_"))
    steps = steps.withColumn("change", F.abs(exact("N") * exact("c_") - exact("C") * exact("n_")))
    best = steps.groupBy("uid").agg(F.max(F.struct("change", (-F.col("ts")).alias("ts"), "n_", "c_", "N", "C")).alias("best")).select("uid", "best.*")
    real = lambda name: F.col(name).cast("double")
    strength = real("change") / F.sqrt(real("N") * real("C") * (real("N") - real("C")))
    return best.select(
        "uid",
        (-F.col("ts")).alias("change_ts"),
        (real("c_") / real("n_")).alias("click_share_before"),
        F.try_divide(real("C") - real("c_"), real("N") - real("n_")).alias("click_share_after"),
        strength.alias("strength"),
        (strength > least).alias("changed"),
    )
