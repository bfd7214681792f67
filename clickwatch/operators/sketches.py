"""Approximate monitoring queries with bounded error.

* Distinct users per hour: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, so a 5% bound holds with a wide margin.
* Percentiles: Spark's quantile summaries (``percentile_approx``) with
  accuracy 10,000, a rank error of at most 0.01% of the rows.
* Heavy hitters: per-user click counts, combined map-side and then filtered
  at the midpoint between the must-report and must-not-report fractions.
  The counts are exact, which meets any count-error bound; the aggregation
  state is one counter per user per task, never the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.functions.timecols import hour_start, seconds_of

HLL_RSD = 0.01
PERCENTILE_ACCURACY = 10000


def approx_distinct_users_hourly(events: DataFrame) -> DataFrame:
    return events.groupBy(hour_start(F.col("ts")).alias("hour")).agg(
        F.approx_count_distinct("uid", HLL_RSD).cast("double").alias("users_estimate")
    )


def approx_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of click delays per UTC hour of the click."""
    q = F.percentile_approx(F.col("delay_s").cast("double"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = delays.groupBy(hour_start(F.col("click_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("delays"), q.alias("q")
    )
    return out.select("hour", "delays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_ctr_quantiles(ctr_rows: DataFrame) -> DataFrame:
    """Median and 95th percentile of window CTRs per UTC hour of the window start."""
    q = F.percentile_approx(F.col("value"), [0.5, 0.95], PERCENTILE_ACCURACY)
    out = ctr_rows.groupBy(hour_start(seconds_of(F.col("window_start"))).alias("hour")).agg(
        F.count(F.lit(1)).alias("windows"), q.alias("q")
    )
    return out.select("hour", "windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_top_clickers(events: DataFrame, report_above: float = 0.01, ignore_below: float = 0.005) -> DataFrame:
    """Users whose share of all clicks exceeds ``report_above``.

    Users at or below ``ignore_below`` never appear; the cut sits halfway.
    """
    clicks = events.where(F.col("is_click"))
    per_user = stored(clicks.groupBy("uid").agg(F.count(F.lit(1)).alias("c")), "clicks-by-user")
    total = per_user.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    cut = (report_above + ignore_below) / 2.0 * total
    return per_user.where(F.col("c") > F.lit(cut)).select("uid", F.col("c").cast("double").alias("clicks_estimate"))
