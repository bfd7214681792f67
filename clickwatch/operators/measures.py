"""Per-user, per-window measures: counts, CTR, click gaps, click delays.

For one key (a user, or an IP) and one window, let the click times sorted
with repeats be ``c1..cn`` and the display times ``d1..dm``.

Measures come in two modes: ``original``, as the original click-fraud job
computes them, and ``documented``, as that job's documentation describes them:

=================  ==========================================  =========================================
measure            original                                    documented
=================  ==========================================  =========================================
ctr                n / m, no row when m = 0                    same
click gaps         the n-1 gaps plus a trailing 0              the n-1 gaps
average gap        (cn - c1) / n                               (cn - c1) / (n - 1); 0.0 when n = 1
gap variance       (n*Q - S*S) / n^2; -1 when n = 1            k = n-1: (k*Q - S*S) / k^2; -1 when n < 3
click delay        c - (latest display < c, else d1),          c - (latest display <= c),
                   only when m >= 2 and c <= dm                 only when such a display exists
average delay      mean of the delays, no row without one      same
=================  ==========================================  =========================================

with ``S = cn - c1`` and ``Q`` the sum of squared gaps between consecutive
clicks.

Scale design
------------
A bot or a shared tracking id can hold a large share of all events, so no
step may gather one key's events in one place.  Events are first compacted
to one row per (key, second) with click and display counts: a hash
aggregation with map-side combining, spread over all seconds of the key.
Only then are they ordered, inside a span of a few window lengths of a key,
which holds one row per distinct second whatever the traffic.  Every measure
above depends only on distinct seconds and the counts at each second (gaps
between equal times are 0; a delay is the same for every click in one second),
so the compaction is exact.

Overlapping windows share the order of their seconds, so seconds are shuffled
and sorted about once, not once for each window.  What a second adds to a
window follows from the click and display before it, if these are in the window.
"""

from __future__ import annotations

from math import gcd
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.decode import TS_MIN
from clickwatch.functions.timecols import seconds_of, trunc_seconds
from clickwatch.operators.events import with_window
from clickwatch.storage import shuffle_partitions

#: Files of events for one task, some 350,000 records of the topics.
TASK_BYTES = 16 * 2**20
MEASURE_COLUMNS = ["clicks", "displays", "ctr", "avg_gap", "gap_variance", "avg_delay"]


def _counts(is_click: Column) -> list[Column]:
    return [
        F.count_if(is_click).alias("n_click"),
        F.count_if(~is_click).alias("n_display"),
    ]


def count_seconds(events: DataFrame, key: str = "uid") -> DataFrame:
    """One row per (key, second) with its click and display counts; events without a key are left out."""
    return events.where(F.col(key).isNotNull()).groupBy(key, "ts").agg(*_counts(F.col("is_click")))


def window_seconds(events: DataFrame, key: str = "uid", size: int = 1800, slide: int = 300) -> DataFrame:
    """One row per (key, window, second) with the click and display counts at that second."""
    per_second = count_seconds(events, key).withColumn("__t", F.timestamp_seconds("ts"))
    out = with_window(per_second, "__t", size, slide)
    return out.select(key, "window_start", "window_end", "ts", "n_click", "n_display")


def second_profile(seconds: DataFrame, key: str = "uid") -> DataFrame:
    """Context of each second inside its (key, window): neighbouring clicks and displays."""
    ordered = Window.partitionBy(key, "window_start").orderBy("ts")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    earlier = ordered.rangeBetween(Window.unboundedPreceding, -1)
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    display_ts = F.when(F.col("n_display") > 0, F.col("ts"))
    click_ts = F.when(F.col("n_click") > 0, F.col("ts"))
    return seconds.withColumns(
        {
            "prev_display": F.max(display_ts).over(earlier),
            "prev_display_incl": F.max(display_ts).over(upto),
            "prev_click": F.max(click_ts).over(before),
            "first_display": F.min(display_ts).over(whole),
            "last_display": F.max(display_ts).over(whole),
            "window_displays": F.sum("n_display").over(whole),
        }
    )


def _original_delay() -> Column:
    """Delay of the clicks at this second by the original job's matching rule."""
    matched = (
        (F.col("n_click") > 0)
        & (F.col("window_displays") >= 2)
        & (F.col("ts") <= F.col("last_display"))
    )
    return F.when(matched, F.col("ts") - F.coalesce(F.col("prev_display"), F.col("first_display")))


def _documented_delay() -> Column:
    """Delay since the latest display at or before this second."""
    return F.when(F.col("n_click") > 0, F.col("ts") - F.col("prev_display_incl"))


def _gap_variance(n: Column, q: Column, s: Column) -> Column:
    """``(n*Q - S*S) / n^2`` with exact integer numerator and denominator."""
    nd = n.cast("decimal(38,0)")
    num = nd * q.cast("decimal(38,0)") - s.cast("decimal(38,0)") * s.cast("decimal(38,0)")
    return num.cast("double") / (nd * nd).cast("double")


def window_stats(
    events: DataFrame,
    key: str = "uid",
    size: int = 1800,
    slide: int = 300,
    window_time: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Sums per (key, window) from which every measure follows.

    ``window_time`` names the column that places events in windows; by
    default it is the payload's event time.  An arrival-time column gives
    the windows of a job that runs on processing time while the measures
    still use payload times.  A task holds the seconds of its share of the
    keys, so ``partitions`` should grow with the events; by default, it
    follows from the files that these are read from.
    """
    if partitions is None and (files := [unquote(file) for file in events.inputFiles()]):
        partitions = shuffle_partitions(events.sparkSession, files, TASK_BYTES)
    if window_time is None:
        return _stats_by_event_time(count_seconds(events, key), key, size, slide, partitions)
    # All times of one slice are in the same windows, so events are counted before they are copied to these.
    begin = trunc_seconds(seconds_of(F.col(window_time)), gcd(size, slide)).alias("slice")
    counts = events.where(F.col(key).isNotNull()).groupBy(key, "ts", begin).agg(*_counts(F.col("is_click")))
    return _stats_by_other_time(counts, key, size, slide, partitions)


def _by_span(
    counts: DataFrame, time: str, key: str, size: int, slide: int, partitions: int | None
) -> tuple[DataFrame, Column]:
    """Counts shuffled once for all their windows, by key and ``span``, and the starts of their windows in that span.

    Exploding the starts keeps the spans together, which ``with_window`` would not, so no shuffle follows.
    """
    span = -(-4 * size // slide) * slide  # a window belongs to the span that it starts in
    latest = trunc_seconds(F.col(time), slide)
    earliest = trunc_seconds(F.col(time) - size, slide) + slide
    spans = F.sequence(trunc_seconds(earliest, span), trunc_seconds(latest, span), F.lit(span).cast("long"))
    starts = F.sequence(F.greatest(earliest, "span"), F.least(latest, F.col("span") + span - slide), F.lit(slide).cast("long"))
    # Before the shuffle, hardly any seconds would share a window, so nothing is gained by combining them there.
    by = [partitions, key, "span"] if partitions else [key, "span"]
    return counts.withColumn("span", F.explode(spans)).repartition(*by), starts


def _so_far(origin: Column, *group: str) -> dict[str, Column]:
    """What precedes each second of a group; clicks are also summed by their seconds since ``origin``."""
    ordered = Window.partitionBy(*group).orderBy("ts")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, ts = F.col("n_click"), F.col("ts")
    return {
        "prev_click": F.max(F.when(n > 0, ts)).over(before),
        "prev_display": F.max(F.when(F.col("n_display") > 0, ts)).over(before),
        "clicks_so_far": F.sum(n).over(upto),
        "since_so_far": F.sum(n * (ts - origin)).over(upto),
    }


def _stats_by_event_time(per_second: DataFrame, key: str, size: int, slide: int, partitions: int | None) -> DataFrame:
    spread, starts = _by_span(per_second, "ts", key, size, slide, partitions)
    # Overlapping windows share the order of their seconds; what precedes the window doesn't count in it.
    placed = spread.withColumns(_so_far(F.col("span"), key, "span")).withColumn("start", F.explode(starts))
    within = {c: F.when(F.col(c) >= F.col("start"), F.col(c)) for c in ("prev_click", "prev_display")}
    return _window_sums(placed.withColumns(within), F.col("span"), key, size)


def _stats_by_other_time(counts: DataFrame, key: str, size: int, slide: int, partitions: int | None) -> DataFrame:
    """The sums where windows don't follow event times, so that each window has its own order of seconds."""
    # A task holds a second once for each of its windows here, so it gets fewer of them.
    copies = -(-size // slide)
    spread, starts = _by_span(counts, "slice", key, size, slide, partitions and partitions * copies)
    placed = spread.withColumn("start", F.explode(starts))
    # A second may have arrived in several slices.
    seconds = placed.groupBy(key, "span", "start", "ts").agg(*[F.sum(c).alias(c) for c in ("n_click", "n_display")])
    first = F.lit(TS_MIN).cast("long")
    return _window_sums(seconds.withColumns(_so_far(first, key, "span", "start")), first, key, size)


def _window_sums(placed: DataFrame, origin: Column, key: str, size: int) -> DataFrame:
    """The sums of each window from its seconds and what precedes these (see ``_so_far``)."""
    n, ts, since = F.col("n_click"), F.col("ts"), F.col("ts") - origin
    display_ts, click_ts = F.when(F.col("n_display") > 0, ts), F.when(n > 0, ts)
    gap = F.when(n > 0, ts - F.col("prev_click"))
    follows = F.col("prev_display").isNotNull()
    # The latest display at or before this second.
    shown = F.coalesce(display_ts, F.col("prev_display"))
    sums = placed.groupBy(key, "span", "start").agg(
        F.sum(n).alias("clicks"),
        F.sum("n_display").alias("displays"),
        F.min(click_ts).alias("first_click"),
        F.max(click_ts).alias("last_click"),
        F.coalesce(F.sum(gap * gap), F.lit(0)).alias("sq_gap_sum"),
        F.min(display_ts - origin).alias("first_display"),
        F.max(display_ts - origin).alias("last_display"),
        F.sum(F.when(follows, n * (ts - F.col("prev_display"))).otherwise(0)).alias("delays"),
        F.sum(F.when(~follows, n).otherwise(0)).alias("early"),
        F.sum(F.when(~follows, n * since).otherwise(0)).alias("early_since"),
        # Both grow with time, so their differences are the clicks after the last display.
        (F.max("clicks_so_far") - F.max(F.when(F.col("n_display") > 0, F.col("clicks_so_far")))).alias("late"),
        (F.max("since_so_far") - F.max(F.when(F.col("n_display") > 0, F.col("since_so_far")))).alias("late_since"),
        F.sum(F.when(n > 0, n * (ts - shown))).alias("doc_delay_sum"),
        F.sum(F.when((n > 0) & shown.isNotNull(), n)).alias("doc_delay_count"),
    )
    # Early clicks count from the first display; those after the last one have no delay.
    early = F.col("early_since") - F.col("early") * F.col("first_display")
    late = F.col("late_since") - F.col("late") * F.col("last_display")
    matched = (F.col("displays") >= 2) & (F.col("clicks") > F.col("late"))
    return sums.select(
        key,
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size).alias("window_end"),
        *["clicks", "displays", "first_click", "last_click", "sq_gap_sum"],
        F.when(matched, F.col("delays") + early - late).alias("delay_sum"),
        F.when(matched, F.col("clicks") - F.col("late")).alias("delay_count"),
        "doc_delay_sum",
        "doc_delay_count",
    )


def measures_from_stats(stats: DataFrame, key: str = "uid", mode: str = "original") -> DataFrame:
    """Turn window sums into measures; nulls mark windows where a measure has no value."""
    n = F.col("clicks")
    m = F.col("displays")
    span = F.col("last_click") - F.col("first_click")
    q = F.col("sq_gap_sum")
    ctr = F.when(m > 0, n.cast("double") / m.cast("double"))
    if mode == "original":
        avg_gap = F.when(n > 0, span.cast("double") / n.cast("double"))
        variance = F.when(n == 1, F.lit(-1.0)).when(n >= 2, _gap_variance(n, q, span))
        d_sum, d_cnt = F.col("delay_sum"), F.col("delay_count")
    elif mode == "documented":
        avg_gap = F.when(n == 1, F.lit(0.0)).when(n > 1, span.cast("double") / (n - 1).cast("double"))
        variance = F.when((n == 1) | (n == 2), F.lit(-1.0)).when(n >= 3, _gap_variance(n - 1, q, span))
        d_sum, d_cnt = F.col("doc_delay_sum"), F.col("doc_delay_count")
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'original' or 'documented'")
    avg_delay = F.when(d_cnt > 0, d_sum.cast("double") / d_cnt.cast("double"))
    return stats.select(
        key,
        "window_start",
        "window_end",
        "clicks",
        "displays",
        ctr.alias("ctr"),
        avg_gap.alias("avg_gap"),
        variance.alias("gap_variance"),
        avg_delay.alias("avg_delay"),
    )


def window_measures(
    events: DataFrame,
    key: str = "uid",
    size: int = 1800,
    slide: int = 300,
    mode: str = "original",
    window_time: str | None = None,
) -> DataFrame:
    """One wide row per (key, window) with counts and all four measures."""
    return measures_from_stats(window_stats(events, key, size, slide, window_time), key, mode)


def click_display_counts(
    events: DataFrame, key: str = "uid", size: int = 1800, slide: int = 300
) -> DataFrame:
    """Clicks and displays per (key, window): one shuffle, combined map-side."""
    placed = with_window(events.where(F.col(key).isNotNull()), "event_time", size, slide)
    return placed.groupBy(key, "window_start", "window_end").agg(
        F.count_if(F.col("is_click")).alias("clicks"),
        F.count_if(~F.col("is_click")).alias("displays"),
    )


def ctr(events: DataFrame, key: str = "uid", size: int = 1800, slide: int = 300) -> DataFrame:
    """Click-through rate per (key, window); windows without a display give no row."""
    counts = click_display_counts(events, key, size, slide)
    return counts.where(F.col("displays") > 0).select(
        key,
        "window_start",
        "window_end",
        (F.col("clicks").cast("double") / F.col("displays").cast("double")).alias("value"),
    )


def measure(
    events: DataFrame,
    name: str,
    key: str = "uid",
    size: int = 1800,
    slide: int = 300,
    mode: str = "original",
    window_time: str | None = None,
) -> DataFrame:
    """One measure as ``(key, window_start, window_end, value)``, rows where it is defined."""
    wide = window_measures(events, key, size, slide, mode, window_time)
    return wide.where(F.col(name).isNotNull()).select(
        key, "window_start", "window_end", F.col(name).alias("value")
    )


def click_gaps(
    events: DataFrame, key: str = "uid", size: int = 1800, slide: int = 300, mode: str = "original"
) -> DataFrame:
    """Seconds from each click to the next click of the same key in the window.

    Repeated clicks in one second give gaps of 0 between them.  In original
    mode the last click gets a trailing 0; in documented mode it gets no row.
    """
    clicks = window_seconds(events, key, size, slide).where(F.col("n_click") > 0)
    ordered = Window.partitionBy(key, "window_start").orderBy("ts")
    clicks = clicks.withColumn("next_click", F.lead("ts").over(ordered))
    nxt = F.col("next_click")
    last_row = F.coalesce(nxt - F.col("ts"), F.lit(0).cast("long"))
    repeats = F.col("n_click") - 1
    if mode == "original":
        gaps = F.concat(F.array_repeat(F.lit(0).cast("long"), repeats.cast("int")), F.array(last_row))
    else:
        tail = F.when(nxt.isNotNull(), F.array(nxt - F.col("ts"))).otherwise(F.array().cast("array<bigint>"))
        gaps = F.concat(F.array_repeat(F.lit(0).cast("long"), repeats.cast("int")), tail)
    return clicks.select(
        key, "window_start", "window_end", F.col("ts").alias("click_ts"), F.explode(gaps).alias("gap_s")
    )


def click_delays(
    events: DataFrame, key: str = "uid", size: int = 1800, slide: int = 300, mode: str = "original"
) -> DataFrame:
    """One row per click that has a delay, with that delay in seconds."""
    prof = second_profile(window_seconds(events, key, size, slide), key)
    delay = _original_delay() if mode == "original" else _documented_delay()
    with_delay = prof.withColumn("delay_s", delay).where(F.col("delay_s").isNotNull())
    return with_delay.select(
        key,
        "window_start",
        "window_end",
        F.col("ts").alias("click_ts"),
        F.explode(F.array_repeat(F.col("delay_s"), F.col("n_click").cast("int"))).alias("delay_s"),
    )


def event_sequences(events: DataFrame, key: str = "uid", size: int = 1800, slide: int = 300) -> DataFrame:
    """Sorted click times and display times (repeats kept) per (key, window)."""
    seconds = window_seconds(events, key, size, slide)
    point = F.struct("ts", "n_click", "n_display")
    grouped = seconds.groupBy(key, "window_start", "window_end").agg(
        F.array_sort(F.collect_list(point)).alias("points")
    )
    clicks = F.flatten(F.transform("points", lambda p: F.array_repeat(p["ts"], p["n_click"].cast("int"))))
    displays = F.flatten(F.transform("points", lambda p: F.array_repeat(p["ts"], p["n_display"].cast("int"))))
    return grouped.select(
        key, "window_start", "window_end", clicks.alias("click_times"), displays.alias("display_times")
    )
