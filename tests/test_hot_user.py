"""A user with a large share of all events: groups stay bounded and results stay exact.

The events are made up for the test: a bot clicking and displaying many
times per second next to a few ordinary users.
"""

import random

from pyspark.sql import functions as F

import bruteforce as bf
from clickwatch.functions.timecols import seconds_of
from clickwatch.operators import measures as ms

T0 = 1591278300


def _events(spark):
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        rows.append(("bot", "click", T0 + rng.randrange(0, 200)))
        rows.append(("bot", "display", T0 + rng.randrange(0, 200)))
    for u in range(5):
        for k in range(10):
            rows.append((f"user{u}", "display", T0 + rng.randrange(0, 1000)))
        rows.append((f"user{u}", "click", T0 + rng.randrange(0, 1000)))
    df = spark.createDataFrame(rows, "uid string, event_type string, ts bigint")
    events = df.select(
        "uid", "ts", F.timestamp_seconds("ts").alias("event_time"), (F.col("event_type") == "click").alias("is_click")
    )
    model = [{"uid": u, "ts": t, "is_click": k == "click"} for u, k, t in rows]
    return events, model


def test_window_groups_hold_one_row_per_second(spark):
    events, _ = _events(spark)
    seconds = ms.window_seconds(events)
    sizes = seconds.groupBy("uid", "window_start").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_click").alias("clicks"))
    bot = sizes.where(F.col("uid") == "bot").agg(F.max("rows"), F.max("clicks")).first()
    assert bot[0] <= 200 < 2000 <= bot[1]


def test_hot_user_measures_are_exact(spark):
    events, model = _events(spark)
    groups = bf.group_windows(model)
    rows = ms.window_measures(events).withColumn("ws", seconds_of(F.col("window_start"))).collect()
    assert len(rows) == len(groups)
    for r in rows:
        c, d = groups[(r["uid"], r["ws"])]
        want = bf.measures(c, d)
        for k in ("clicks", "displays", "ctr", "avg_gap", "gap_variance", "avg_delay"):
            a, b = r[k], want[k]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), (r["uid"], k, a, b)
