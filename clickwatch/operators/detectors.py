"""Anomaly detectors: thresholds on window measures.

Default rules of the original job:

* ``ctr``: click-through rate above 0.3 (strict).
* ``avg_gap``: average click gap strictly between 0 and 1.5 s.  An average
  of 0 (one click, or a burst inside one second) is never flagged.
* ``click_delay``: average delay strictly below 2 s, with no lower bound, so
  zero and negative averages are flagged.
* ``gap_variance`` (opt-in): variance at least 0 and strictly below 1.  The
  ``-1`` of a single click is never flagged.

All detectors read one wide measure table and emit their flags through one
generator, so the events are scanned, shuffled and aggregated once however
many detectors run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.config import DEFAULT_PROFILE, Profile
from clickwatch.operators.measures import ctr as ctr_measure
from clickwatch.operators.measures import window_measures

# Measure column read by each detector in the wide measure table.
MEASURE_OF = {"ctr": "ctr", "avg_gap": "avg_gap", "click_delay": "avg_delay", "gap_variance": "gap_variance"}


def flag(detector: str, value: Column, threshold: float) -> Column:
    """True when ``value`` is anomalous for ``detector`` at ``threshold``."""
    t = F.lit(float(threshold))
    if detector == "ctr":
        return value > t
    if detector == "avg_gap":
        return (value > 0) & (value < t)
    if detector == "click_delay":
        return value < t
    if detector == "gap_variance":
        return (value >= 0) & (value < t)
    raise ValueError(f"unknown detector {detector!r}")


def threshold_of(detector: str, profile: Profile) -> float:
    return {
        "ctr": profile.ctr_above,
        "avg_gap": profile.gap_below,
        "click_delay": profile.delay_below,
        "gap_variance": profile.variance_below,
    }[detector]


def bounded_flag(
    value: Column,
    lower: float | None,
    lower_inclusive: bool | None,
    upper: float | None,
    upper_inclusive: bool | None,
) -> Column:
    """A flag from explicit bounds; a null bound is no bound, strict unless inclusive."""
    cond = value.isNotNull()
    if lower is not None:
        cond = cond & ((value >= lower) if lower_inclusive else (value > lower))
    if upper is not None:
        cond = cond & ((value <= upper) if upper_inclusive else (value < upper))
    return cond


def filter_measure(measure: DataFrame, detector: str, threshold: float) -> DataFrame:
    """Rows of a ``(key, window_start, window_end, value)`` measure that the detector flags."""
    return measure.where(flag(detector, F.col("value"), threshold))


def explode_flags(wide: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (anomaly, key, window) from ``(name, value, flagged)`` rules over a wide table."""
    entries = [
        F.struct(F.lit(name).alias("anomaly"), value.alias("value"), F.coalesce(cond, F.lit(False)).alias("hit"))
        for name, value, cond in rules
    ]
    hits = F.filter(F.array(*entries), lambda e: e["hit"])
    return wide.select(key, "window_start", "window_end", F.inline(hits)).select(
        key, "window_start", "window_end", "anomaly", "value"
    )


def detect(
    events: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    detectors: tuple[str, ...] | None = None,
    key: str = "uid",
    mode: str = "original",
    window_time: str | None = None,
) -> DataFrame:
    """Run detectors over events: one row per (anomaly, key, window) with the measure value."""
    detectors = detectors or profile.detectors
    wide = window_measures(events, key, profile.size, profile.slide, mode, window_time)
    rules = []
    for d in detectors:
        value = F.col(MEASURE_OF[d])
        rules.append((d, value, flag(d, value, threshold_of(d, profile))))
    return explode_flags(wide, key, rules)


def ctr_anomalies(events: DataFrame, profile: Profile = DEFAULT_PROFILE, key: str = "uid") -> DataFrame:
    """Windows whose click-through rate is above the threshold (counts only, one shuffle)."""
    return filter_measure(ctr_measure(events, key, profile.size, profile.slide), "ctr", profile.ctr_above)
