"""Detection driven by a settings table.

The settings table has one row per detector: the measure it reads, optional
lower and upper bounds (strict unless marked inclusive), whether it is
enabled, and its window size and slide.  The table is configuration of a
fixed, tiny size, so it is read on the driver; detectors that share window
settings share one measure computation.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickwatch.operators.detectors import bounded_flag, explode_flags
from clickwatch.operators.measures import window_measures

# Measure names used in settings tables and the wide-table column of each.
SETTINGS_MEASURES = {
    "click_through_rate": "ctr",
    "average_click_gap": "avg_gap",
    "average_click_delay": "avg_delay",
    "click_gap_variance": "gap_variance",
}


def enabled_detectors(settings: DataFrame, *window_settings: str) -> dict[tuple[int, ...], list[Row]]:
    """The enabled rows, grouped by the columns ``window_settings``; both in a fixed order."""
    groups: dict[tuple[int, ...], list[Row]] = defaultdict(list)
    for row in sorted(settings.where("enabled").collect(), key=lambda r: r["detector"]):
        if row["measure"] not in SETTINGS_MEASURES:
            raise ValueError(f"unknown measure {row['measure']!r} for detector {row['detector']!r}")
        groups[tuple(int(row[c]) for c in window_settings)].append(row)
    return dict(sorted(groups.items()))


def rule(row: Row, name: str) -> tuple[str, Column, Column]:
    """A detector's rule under ``name``, for ``explode_flags``."""
    value = F.col(SETTINGS_MEASURES[row["measure"]])
    bounds = (row[c] for c in ("lower_bound", "lower_inclusive", "upper_bound", "upper_inclusive"))
    return name, value, bounded_flag(value, *bounds)


def detect_with_settings(events: DataFrame, settings: DataFrame, key: str = "uid") -> DataFrame:
    parts = [
        explode_flags(window_measures(events, key, size, slide), key, [rule(row, row["detector"]) for row in rows])
        for (size, slide), rows in enabled_detectors(settings, "window_size_s", "window_slide_s").items()
    ]
    if not parts:
        schema = f"{key} string, window_start timestamp, window_end timestamp, anomaly string, value double"
        return events.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)
