"""Thresholds and baselines learned from the archive.

* Per-user CTR baselines: mean and population standard deviation of a
  user's archive window CTRs; live windows far above the user's own normal
  are flagged.
* Learned detector thresholds: exact nearest-rank quantiles of the
  archive's measure distribution, found without ordering all values in one
  place (see ``nearest_rank``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_ctr_baseline_outliers(
    train_ctr: DataFrame, live_ctr: DataFrame, min_windows: int = 12, sigmas: float = 3.0
) -> DataFrame:
    baseline = train_ctr.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_train"),
        # The sum of equal rates is rounded, which would put their mean just below them.
        F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value")).alias("baseline_mean"),
        F.when(F.min("value") == F.max("value"), F.lit(0.0)).otherwise(F.stddev_pop("value")).alias("baseline_std"),
    ).where(F.col("n_train") >= min_windows)
    joined = live_ctr.join(baseline, "uid")
    limit = F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std")
    return joined.where(F.col("value") > limit).select(
        "uid", "window_start", "window_end", "value", "baseline_mean", "baseline_std", "n_train"
    )


def nearest_rank(values: DataFrame, q: float, accuracy: int = 10000) -> tuple[float | None, int]:
    """The exact ``ceil(q*n)``-th smallest ``value`` and ``n``; (None, 0) when empty.

    Exact selection in distributed passes.  Each pass takes two approximate
    quantiles just below and above the wanted rank and counts the values on
    either side of them.  Either one of the two has the rank, or the next pass
    looks only at the values between (or beyond) them, about ``4 / accuracy``
    of the last ones.  Only counts and the two quantiles reach the driver.
    """
    value = F.col("value")
    inside = values.select(value.cast("double").alias("value")).where(value.isNotNull())
    n = left = inside.count()
    if n == 0:
        return None, 0
    rank = max(1, math.ceil(q * n))
    while True:
        near = [min(1.0, max(0.0, rank / left + e / accuracy)) for e in (-2, 2)]
        low, high = inside.agg(F.percentile_approx("value", near, accuracy)).first()[0]
        below_low, to_low, below_high, to_high = inside.agg(
            F.count_if(value < low), F.count_if(value <= low), F.count_if(value < high), F.count_if(value <= high)
        ).first()
        if below_low < rank <= to_low:
            return float(low), n
        if below_high < rank <= to_high:
            return float(high), n
        if rank <= below_low:
            inside, left = inside.where(value < low), below_low
        elif rank <= below_high:
            inside, left, rank = inside.where((value > low) & (value < high)), below_high - to_low, rank - to_low
        else:
            inside, left, rank = inside.where(value > high), left - to_high, rank - to_high
