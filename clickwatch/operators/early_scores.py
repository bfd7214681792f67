"""Scores for clicks on arrival, before the windows around them have closed.

What counts is the user's traffic of the last half hour, as far as it has arrived: the share of clicks, their
number, and the time since the latest display.  How often clicks in such a situation turned out suspicious
is learned from past events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.functions.timecols import trunc_seconds
from clickwatch.operators.blocklist import flagged_slides

SITUATION = ["share", "clicks", "wait"]
#: How many clicks what is known of a coarser situation weighs against those seen in a finer one.
PRIOR_CLICKS = 20


def _magnitude(count: Column) -> Column:
    return F.floor(F.log2(count + 1)).cast("int")


def click_situations(events: DataFrame, at: Column, slice_s: int = 300, slices: int = 5) -> DataFrame:
    """Every click with the situation that its user was in at the time ``at`` (in microseconds).

    Full slices of time are counted first; only the events of one slice are put in order.  Events at the very
    same time count as known.
    """
    placed = events.withColumn("at", at).withColumn("slice", trunc_seconds(F.floor(F.col("at") / 1_000_000), slice_s))
    click = F.col("is_click").cast("long")
    full = placed.groupBy("uid", "slice").agg(F.sum(click).alias("c0"), F.sum(1 - click).alias("d0"))
    before = Window.partitionBy("uid").orderBy("slice").rangeBetween(-slices * slice_s, -1)
    past = full.select("uid", "slice", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("c0", "d0")])
    so_far = Window.partitionBy("uid", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumns(
        {"c1": F.sum(click).over(so_far), "d1": F.sum(1 - click).over(so_far), "shown": F.max(F.when(~F.col("is_click"), F.col("at"))).over(so_far)}
    )
    clicks, displays = F.col("c0") + F.col("c1"), F.col("d0") + F.col("d1")
    wait = F.when(F.col("shown").isNotNull(), _magnitude((F.col("at") - F.col("shown")) / 1_000_000)).otherwise(-1)
    return running.where("is_click").join(past, ["uid", "slice"]).select(
        *events.columns, F.floor(clicks * 20 / (clicks + displays)).cast("int").alias("share"), _magnitude(clicks).alias("clicks"), wait.alias("wait")
    )


def learn_early_scores(events: DataFrame, anomalies: DataFrame, slide: int = 300) -> DataFrame:
    """How likely a click is suspicious in each situation, from events that are complete.

    A click is suspicious if a window around it is flagged for its user.  A situation with few clicks borrows from
    the coarser one without its last part, which has a row of its own, with null for that part.  The
    table has a few thousand rows at most, whatever the number of events.
    """
    seen = click_situations(events, F.col("ts") * 1_000_000).withColumn("slide", trunc_seconds(F.col("ts"), slide))
    judged = seen.join(flagged_slides(anomalies, slide), ["uid", "slide"], "left").select(*SITUATION, F.col("suspicious").isNotNull().cast("int").alias("bad"))
    counts = stored(judged.groupBy(*SITUATION).agg(F.count("*").alias("n"), F.sum("bad").alias("bad")), "situations")
    n, bad = counts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 1) / ((n or 0) + 2)
    model = counts.sparkSession.createDataFrame([(None, None, None, overall)], "share int, clicks int, wait int, score double")
    finer = None
    for depth in range(1, len(SITUATION) + 1):
        parts = SITUATION[:depth]
        sums = counts.groupBy(*parts).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if finer is None:
            sums = sums.withColumn("prior", F.lit(overall))
        else:
            sums = sums.join(finer.select(*parts[:-1], F.col("score").alias("prior")), parts[:-1])
        finer = sums.select(*parts, ((F.col("bad") + F.col("prior") * PRIOR_CLICKS) / (F.col("n") + PRIOR_CLICKS)).alias("score"))
        model = model.unionByName(finer, allowMissingColumns=True)
    return model


def score_clicks(events: DataFrame, model: DataFrame) -> DataFrame:
    """Every click with its ``score``, from 0 (clean) to 1 (suspicious), by what had arrived at its ``broker_ts``."""
    scored = click_situations(events, F.unix_micros("broker_ts"))
    overall = model.where(" and ".join(f"{c} is null" for c in SITUATION)).first()["score"]
    names = []
    for depth in range(len(SITUATION), 0, -1):
        parts, rest = SITUATION[:depth], SITUATION[depth:]
        level = model
        for c in parts:
            level = level.where(F.col(c).isNotNull())
        for c in rest:
            level = level.where(F.col(c).isNull())
        names.append(f"score_{depth}")
        level = level.select(*parts, F.col("score").alias(names[-1]))
        scored = scored.join(F.broadcast(level), parts, "left")
    return scored.select(*events.columns, F.coalesce(*names, F.lit(overall)).alias("score"))
