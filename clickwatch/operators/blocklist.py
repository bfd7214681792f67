"""Users to block since they were flagged before, and what blocking them would have brought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.timecols import trunc_seconds, utc_date

DAY = 86_400


def blocklist(anomalies: DataFrame) -> DataFrame:
    """Each flagged user with the first UTC day that begins when a flagged window has ended."""
    first = F.ceil(F.unix_seconds(F.min("window_end")) / F.lit(DAY)) * DAY
    return anomalies.groupBy("uid").agg(utc_date(first).alias("blocked_from"))


def flagged_slides(anomalies: DataFrame, slide: int = 300) -> DataFrame:
    """The slides of time (``slide``, in seconds) in which a user's clicks are ``suspicious``.

    A click is suspicious if any window around it is flagged for its user.
    """
    covered = F.explode(F.sequence(F.unix_seconds("window_start"), F.unix_seconds("window_end") - slide, F.lit(slide)))
    return anomalies.select("uid", covered.alias("slide")).distinct().withColumn("suspicious", F.lit(True))


def backtest_blocklist(events: DataFrame, anomalies: DataFrame, blocked: DataFrame, slide: int = 300) -> DataFrame:
    """For each day, the clicks in all, the suspicious ones, and how many of both a blocklist would have stopped.

    Clicks are counted by user and slide before anything is joined, so a busy user is a few rows for each day.
    """
    flagged = flagged_slides(anomalies, slide)
    clicks = events.where("is_click").groupBy("uid", trunc_seconds(F.col("ts"), slide).alias("slide")).agg(F.count("*").alias("clicks"))
    by_user = clicks.join(flagged, ["uid", "slide"], "left").groupBy("uid", utc_date(F.col("slide")).alias("day")).agg(
        F.sum("clicks").alias("clicks"), F.sum(F.when(F.col("suspicious"), F.col("clicks")).otherwise(0)).alias("suspicious")
    )
    stopped = F.coalesce(F.col("blocked_from") <= F.col("day"), F.lit(False))
    only = lambda name: F.sum(F.when(stopped, F.col(name)).otherwise(0))
    return by_user.join(blocked, "uid", "left").groupBy("day").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("suspicious").alias("suspicious_clicks"),
        only("clicks").alias("blocked_clicks"),
        only("suspicious").alias("blocked_suspicious_clicks"),
        F.count_if(stopped).alias("blocked_uids"),
    )
