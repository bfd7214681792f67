"""Judging single clicks: which are suspicious, and which display each one answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.timecols import trunc_seconds
from clickwatch.sources.topics import COORDINATES


def screen_clicks(events: DataFrame, anomalies: DataFrame, size: int = 1800, slide: int = 300) -> DataFrame:
    """Every click with the ``detectors`` that flag its user in any window around it.

    Flagged windows are broken down to the slides that they cover, so each click looks up one slide
    instead of all its windows.  ``detectors`` is sorted, and empty for a clean click.  ``size`` has to
    be a multiple of ``slide``.
    """
    covered = F.explode(F.sequence(F.unix_seconds("window_start"), F.unix_seconds("window_end") - slide, F.lit(slide)))
    flagged = anomalies.select("uid", covered.alias("slide"), "anomaly").groupBy("uid", "slide").agg(
        F.array_sort(F.collect_set("anomaly")).alias("detectors")
    )
    clicks = events.where("is_click").withColumn("slide", trunc_seconds(F.col("ts"), slide))
    detectors = F.coalesce("detectors", F.array().cast("array<string>"))
    return clicks.join(flagged, ["uid", "slide"], "left").select(
        *COORDINATES, "uid", "ts", "ip", "impression_id", (F.size(detectors) > 0).alias("suspicious"), detectors.alias("detectors")
    )


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Every click with the latest display of the same user and impression at or before it.

    Of displays in the same second, the one with the smallest coordinates counts.  The display columns
    are null where none fits, as for every click without an impression.

    Matching runs hour by hour, and each hour is told the last display of the hours before it.  So no
    task has to order all events of a busy impression.
    """
    key = ["uid", "impression_id"]
    shown = events.where("not is_click and impression_id is not null").groupBy(*key, "ts").agg(
        F.min(F.struct(*COORDINATES)).alias("record")
    )
    shown = shown.select(*key, "ts", F.struct("ts", "record").alias("display"))
    clicks = events.where("is_click").select(*COORDINATES, *key, "ts")
    rows = clicks.unionByName(shown, allowMissingColumns=True).withColumn("hour", trunc_seconds(F.col("ts"), 3600))

    in_hour = Window.partitionBy(*key, "hour").orderBy("ts", F.col("display").isNull())
    latest = F.last("display", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = rows.withColumn("latest", latest).where(F.col("topic").isNotNull())

    by_hour = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.where("impression_id is not null").groupBy(*key, "hour").agg(F.max("display").alias("display"))
    carried = hours.select(*key, "hour", F.last("display", ignorenulls=True).over(by_hour).alias("earlier"))

    found = matched.join(carried, [*key, "hour"], "left").withColumn("found", F.coalesce("latest", "earlier"))
    return found.select(
        *COORDINATES,
        *key,
        F.col("ts").alias("click_ts"),
        F.col("found.record.topic").alias("display_topic"),
        F.col("found.record.kafka_partition").alias("display_partition"),
        F.col("found.record.kafka_offset").alias("display_offset"),
        F.col("found.ts").alias("display_ts"),
        (F.col("ts") - F.col("found.ts")).alias("delay_s"),
    )


def unanswered_displays(displays: DataFrame, clicks: DataFrame, wait_s: int = 1800, slice_s: int = 60) -> DataFrame:
    """The rows of ``displays`` that no click of the same user answers.

    A click answers a display if its ``ts`` is the same or later, and both arrived (``broker_ts``) at most
    ``wait_s`` apart.  So only the largest ``ts`` among the clicks around a display matters.  It is taken
    from whole slices of arrival time first.  Displays still open are then compared with the single clicks of the
    two slices that their time span covers in part, so no task orders more than one slice of a user's traffic.
    ``wait_s`` has to be a multiple of ``slice_s``.
    """
    unit, wait = slice_s * 1_000_000, wait_s * 1_000_000
    columns = [F.col(c) for c in displays.columns]
    unanswered = F.col("clicked").isNull() | (F.col("clicked") < F.col("ts"))
    at = F.unix_micros("broker_ts")
    answers = clicks.select("uid", at.alias("at"), F.col("ts").alias("click_ts"))
    shown = displays.where(F.col("broker_ts").isNotNull()).withColumn("slice", trunc_seconds(at, unit))

    slices = answers.select("uid", trunc_seconds(F.col("at"), unit).alias("slice"), "click_ts").unionByName(
        shown.select("uid", "slice"), allowMissingColumns=True
    )
    around = Window.partitionBy("uid").orderBy("slice").rangeBetween(unit - wait, wait - unit)
    latest = slices.groupBy("uid", "slice").agg(F.max("click_ts").alias("click_ts")).select(
        "uid", "slice", F.max("click_ts").over(around).alias("clicked")
    )
    still_open = shown.join(latest, ["uid", "slice"]).where(unanswered).select(*columns)
    for side in (-1, 1):  # the start of the span, then its end
        edges = still_open.withColumn("at", at + side * wait).unionByName(answers, allowMissingColumns=True)
        inwards = Window.partitionBy("uid", trunc_seconds(F.col("at"), unit)).orderBy(F.col("at") * side)
        inwards = inwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        # With the start of the span, times run backwards, so that both frames only ever grow.
        clicked = edges.withColumn("clicked", F.max("click_ts").over(inwards))
        still_open = clicked.where(F.col("ts").isNotNull() & unanswered).select(*columns)
    return still_open
