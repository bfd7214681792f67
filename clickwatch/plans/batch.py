"""Batch jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected.  The live events come from the two topic tables; the archive
jobs read ``event_archive``; the log jobs read a generic ``events`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import logging

from clickwatch.config import DEFAULT_PROFILE, WIDE_PROFILE, stored, work_dir
from clickwatch.operators import behaviour as bh
from clickwatch.operators import blocklist as bl
from clickwatch.operators import clicks as ck
from clickwatch.operators import detectors as det
from clickwatch.operators import early_scores as es
from clickwatch.operators import events as ev
from clickwatch.operators import measures as ms
from clickwatch.operators import networks as nw
from clickwatch.operators import visits as vs
from clickwatch.plans import tables as tb
from clickwatch.sources import archive as ar
from clickwatch.sources.anomaly_lines import write_anomaly_lines
from clickwatch.sources.topics import COORDINATES, distinct_records

LOG = logging.getLogger("clickwatch")

D = DEFAULT_PROFILE
ANOMALY_COLUMNS = ["uid", "window_start", "window_end", "anomaly", "value"]


# Sources and decoding -------------------------------------------------------


def read_ad_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics as one source of raw records, each record once."""
    return distinct_records(tb.topic_rows(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed live events decoded by field name."""
    return ev.decode_messages(tb.topic_rows(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be decoded, with their reason, written to a quarantine table."""
    out = work_dir(spark, "quarantine")
    ev.quarantine(tb.topic_rows(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def decode_messages_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode, failing on the first invalid record."""
    return ev.decode_strict(tb.topic_rows(spark, tables_dir))


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classify_events(tb.live(spark, tables_dir))


def click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.click_events(tb.live(spark, tables_dir))


def topic_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.topic_payload_mismatch(tb.live(spark, tables_dir))


# Windows and measures -------------------------------------------------------


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.sliding_windows(tb.live(spark, tables_dir), D.size, D.slide)


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and displays per user in fixed 5-minute windows."""
    return ms.click_display_counts(tb.live_counts(spark, tables_dir), "uid", 300, 300)


def click_display_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.click_display_counts(tb.live_counts(spark, tables_dir), "uid", D.size, D.slide)


def ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.ctr(tb.live_counts(spark, tables_dir), "uid", D.size, D.slide)


def event_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.event_sequences(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide)


def click_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.click_gaps(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide, "original")


def click_gaps_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.click_gaps(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide, "documented")


def click_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.click_delays(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide, "original")


def click_delays_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.click_delays(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide, "documented")


def _measure(spark, tables_dir, name, mode="original"):
    return ms.measure(tb.live_for_measures(spark, tables_dir), name, "uid", D.size, D.slide, mode)


def avg_click_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "avg_gap")


def avg_click_gap_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "avg_gap", "documented")


def click_gap_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "gap_variance")


def click_gap_variance_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "gap_variance", "documented")


def avg_click_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "avg_delay")


def avg_click_delay_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "avg_delay", "documented")


def user_window_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.window_measures(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide)


# Detectors ------------------------------------------------------------------


def ctr_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.ctr_anomalies(tb.live_counts(spark, tables_dir), D)


def click_gap_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.filter_measure(avg_click_gap(spark, tables_dir), "avg_gap", D.gap_below)


def click_delay_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.filter_measure(avg_click_delay(spark, tables_dir), "click_delay", D.delay_below)


def gap_variance_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.filter_measure(click_gap_variance(spark, tables_dir), "gap_variance", D.variance_below)


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three default detectors of the original job on the live events."""
    return det.detect(tb.live_for_measures(spark, tables_dir), D)


def detect_fraud_with_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four detectors; their lines go to four folders, the variance detector's included.

    The anomaly rows are written once to the shared folder; the lines are
    produced from that table and the returned DataFrame reads it.
    """
    out = work_dir(spark, "fraud-with-variance")
    found = det.detect(tb.live_for_measures(spark, tables_dir), D, ("ctr", "avg_gap", "click_delay", "gap_variance"))
    found.write.parquet(f"{out}/anomalies")
    written = spark.read.parquet(f"{out}/anomalies")
    write_anomaly_lines(written, f"{out}/lines")
    return written


def detect_fraud_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.detect(
        tb.live_for_measures(spark, tables_dir), D, ("ctr", "avg_gap", "click_delay", "gap_variance"), mode="documented"
    )


def detect_fraud_arrival_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows by broker arrival time; gaps and delays still use payload times."""
    return det.detect(tb.live(spark, tables_dir, ("uid", "ts", "broker_ts"), ("uid", "ts")), D, window_time="broker_ts")


def ctr_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = ms.click_display_counts(tb.live_counts(spark, tables_dir, "ip"), "ip", D.size, D.slide)
    return counts.where(F.col("displays") > 0).withColumn(
        "value", F.col("clicks").cast("double") / F.col("displays").cast("double")
    )


def detect_anomalies_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.detect(tb.live_for_measures(spark, tables_dir, "ip"), D, key="ip")


def settings_driven_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detectors, bounds and windows as the settings table enables them."""
    from clickwatch.plans.settings import detect_with_settings

    return detect_with_settings(tb.live_for_measures(spark, tables_dir), tb.settings(spark, tables_dir))


# Single clicks --------------------------------------------------------------


def screen_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and suspicious clicks of the live day, written as two tables: one folder for each.

    Reports and billing read the folder of the clean ones.
    """
    out = work_dir(spark, "screened-clicks")
    events = stored(tb.live(spark, tables_dir, fields=("uid", "ts", "ip", "impression_id")), "live-events")
    screened = ck.screen_clicks(events, det.detect(events, D), D.size, D.slide)
    screened.write.partitionBy("suspicious").parquet(out)
    return spark.read.schema(screened.schema).parquet(out).select(screened.columns)


def attribute_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad display that each live click answers."""
    return ck.attribute_clicks(stored(tb.live(spark, tables_dir, fields=("uid", "ts", "impression_id")), "live-events"))


# Behaviour and networks -----------------------------------------------------


def periodic_clickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live users who click at a fixed period, as robots do that the gap detectors overlook."""
    return bh.periodic_clickers(tb.live_counts(spark, tables_dir), D.size, D.slide)


def session_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and measures for each visit of a live user, however long it lasts, instead of fixed windows."""
    return vs.visit_measures(tb.live_for_measures(spark, tables_dir))


def click_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where live users click twice within ten seconds of a display, which people rarely do."""
    return vs.event_patterns(tb.live_for_measures(spark, tables_dir))


def ctr_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each archive user's share of clicks changed, to find accounts that robots took over."""
    return bh.click_share_changes(tb.archive_events(spark, tables_dir).select("uid", "ts", "is_click"))


def coordinated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of live users who keep appearing on the same addresses at the same times."""
    return nw.coordinated_users(tb.live(spark, tables_dir, fields=("uid", "ts", "ip")))


def ip_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live addresses by the suspicion that flagged users spread over them, to decide which to block."""
    events = stored(tb.live(spark, tables_dir, fields=("uid", "ts", "ip")), "live-events")
    return nw.ip_risk_scores(events, det.detect(events, D))


def backtest_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a blocklist of users flagged on earlier days would have stopped, day by day.

    The history is the archive followed by the live day.  The blocklist is written as a table of its own.
    """
    columns = ["uid", "ts", "event_time", "is_click"]
    history = tb.archive_events(spark, tables_dir).select(columns).unionByName(tb.live_for_measures(spark, tables_dir).select(columns))
    history = stored(history, "event-history")
    anomalies = stored(det.detect(history, D), "history-anomalies")
    return bl.backtest_blocklist(history, anomalies, stored(bl.blocklist(anomalies), "blocklist"), D.slide)


def early_click_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live clicks scored on arrival, by a model of the archive's suspicious clicks, which is saved as a table."""
    past = stored(tb.archive_events(spark, tables_dir).select("uid", "ts", "event_time", "is_click"), "past-events")
    model = stored(es.learn_early_scores(past, det.detect(past, D), D.slide), "early-score-model")
    events = stored(tb.live(spark, tables_dir, fields=("uid", "ts", "broker_ts")), "live-events")
    return es.score_clicks(events, model).select(*COORDINATES, "uid", "ts", "score")


# Archive --------------------------------------------------------------------


def extend_event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event archive by event date, with the live day's events added."""
    out = work_dir(spark, "event-archive")
    ar.write_dated_archive(tb.archive_events(spark, tables_dir), out)
    ar.load_live_events(tb.live(spark, tables_dir), out)
    return ar.read_dated_archive(spark, out)


def clean_archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable archive rows; the rejected ones are counted by reason and logged."""
    rejected = ar.reject_counts(tb.archive_rows(spark, tables_dir))
    LOG.info("archive rows rejected by reason: %s", rejected)
    return tb.archive_events(spark, tables_dir)


def archive_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.archive_quality_report(tb.archive_rows(spark, tables_dir))


def dedup_archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.dedup_archive_events(tb.archive_rows(spark, tables_dir))


def detect_fraud_wide_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.detect(tb.archive_events(spark, tables_dir), WIDE_PROFILE)


def archive_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default detectors over the archive (every usable row counts)."""
    return det.detect(tb.archive_events(spark, tables_dir), D)


# Generic event log ----------------------------------------------------------


def event_log_ctr_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.ctr_anomalies(tb.log_events(spark, tables_dir), D)


def event_log_wide_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.detect(tb.log_events(spark, tables_dir), WIDE_PROFILE)
