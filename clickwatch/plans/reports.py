"""Report, quality, sketch and learning jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.config import DEFAULT_PROFILE, stored, work_dir
from clickwatch.operators import baselines as bl
from clickwatch.operators import detectors as det
from clickwatch.operators import ip_groups as ipg
from clickwatch.operators import measures as ms
from clickwatch.operators import quality as qu
from clickwatch.operators import reports as rp
from clickwatch.operators import sketches as sk
from clickwatch.operators.clusters import measure_clusters as _clusters
from clickwatch.plans import tables as tb
from clickwatch.sources import anomaly_lines as al

D = DEFAULT_PROFILE


def _anomalies(spark, tables_dir):
    return det.detect(tb.live_for_measures(spark, tables_dir), D)


def anomaly_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.anomaly_hourly_counts(_anomalies(spark, tables_dir))


def flagged_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.flagged_users_daily(_anomalies(spark, tables_dir))


def multi_signal_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.multi_signal_windows(_anomalies(spark, tables_dir))


def first_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.first_detection(_anomalies(spark, tables_dir))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.anomaly_episodes(_anomalies(spark, tables_dir), D.slide)


def ctr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.ctr_histogram(ms.click_display_counts(tb.live_counts(spark, tables_dir), "uid", D.size, D.slide))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.delay_histogram(ms.click_delays(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide))


def top_clickers_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.top_clickers_hourly(tb.live(spark, tables_dir, fields=("uid", "ts")))


def hot_user_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.hot_user_windows(ms.click_display_counts(tb.live_counts(spark, tables_dir), "uid", D.size, D.slide))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.user_activity_summary(tb.live(spark, tables_dir, fields=("uid", "ts", "ip")))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged windows and users at every threshold; the measures are stored, as each detector reads them."""
    wide = ms.window_measures(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide)
    wide = stored(wide.select("uid", "ctr", "avg_gap", "avg_delay"), "threshold-sweep")
    rows = [wide.where(F.col(c).isNotNull()).select("uid", F.col(c).alias("value")) for c in ("ctr", "avg_gap", "avg_delay")]
    return rp.threshold_sweep(*rows)


# Quality --------------------------------------------------------------------


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.duplicate_messages(tb.topic_rows(spark, tables_dir))


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.retry_duplicates(tb.topic_rows(spark, tables_dir))


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.message_quality_report(tb.topic_rows(spark, tables_dir))


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.ingest_lag_report(tb.live(spark, tables_dir, fields=("broker_ts", "ts")))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late events; the decoded events are stored, as the running maximum reads them at three levels."""
    events = stored(tb.live(spark, tables_dir, fields=("broker_ts", "uid", "ts")), "late-events")
    return qu.late_events(events, D.max_delay_s, D.size, D.slide)


# Sketches -------------------------------------------------------------------


def approx_distinct_users_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_users_hourly(tb.live(spark, tables_dir, fields=("uid", "ts")))


def approx_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_delay_percentiles(ms.click_delays(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide))


def approx_ctr_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_ctr_quantiles(ms.ctr(tb.live_counts(spark, tables_dir), "uid", D.size, D.slide))


def approx_top_clickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_top_clickers(tb.live(spark, tables_dir, fields=("uid", "ts")))


# Learning from the archive --------------------------------------------------


def user_ctr_baseline_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = ms.ctr(tb.archive_events(spark, tables_dir), "uid", D.size, D.slide)
    live = ms.ctr(tb.live_counts(spark, tables_dir), "uid", D.size, D.slide)
    return bl.user_ctr_baseline_outliers(train, live)


# Quantile and flag direction of each learned detector.
LEARNED = [("ctr", 0.99, "ctr"), ("avg_gap", 0.01, "avg_gap"), ("click_delay", 0.01, "avg_delay")]


def learned_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thresholds from the archive's measure quantiles, and the live windows they flag.

    The archive measures are written once to the shared folder, since all
    selection passes of every detector read them; the live flags of all
    detectors are counted in one aggregation.
    """
    train = ms.window_measures(tb.archive_events(spark, tables_dir), "uid", D.size, D.slide)
    train = stored(train.select("ctr", "avg_gap", "avg_delay"), "learned-thresholds")
    found = []
    for detector, q, column in LEARNED:
        values = train.where(F.col(column).isNotNull())
        if detector == "avg_gap":
            values = values.where(F.col(column) > 0)
        t, n = bl.nearest_rank(values.select(F.col(column).alias("value")), q)
        found.append((detector, t, n, column))
    live = ms.window_measures(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide)
    counts = live.agg(
        *[
            F.count_if(F.coalesce(det.flag(d, F.col(c), t), F.lit(False))).alias(d)
            for d, t, n, c in found
            if t is not None
        ],
        F.lit(0).alias("__none"),
    ).first()
    rows = [(d, t, n, int(counts[d]) if t is not None else 0) for d, t, n, c in found]
    return spark.createDataFrame(rows, "detector string, threshold double, training_windows bigint, live_flagged bigint")


def measure_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of user windows; the measures are stored, as every iteration reads them."""
    wide = ms.window_measures(tb.live_for_measures(spark, tables_dir), "uid", D.size, D.slide)
    return _clusters(stored(wide, "measure-clusters"))


# Shared IPs -----------------------------------------------------------------


def shared_ip_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of users; pairs of user and address are stored, as the users and the links between them both follow from these."""
    pairs = tb.live(spark, tables_dir, fields=("uid", "ip"), once=False).select("uid", "ip").distinct()
    return ipg.shared_ip_user_groups(stored(pairs, "user-addresses"))


def flagged_group_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged users of each group; the decoded events are stored, as the groups and the detectors both read them."""
    events = stored(tb.live(spark, tables_dir, ("uid", "ts", "ip"), ("uid", "ts")), "group-spread")
    return ipg.flagged_group_spread(ipg.shared_ip_user_groups(events), det.detect(events, D))


# Anomaly lines --------------------------------------------------------------


def write_anomaly_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default detectors' lines and return them as read back from the folders."""
    out = work_dir(spark, "anomaly-lines")
    al.write_anomaly_lines(_anomalies(spark, tables_dir), out)
    return al.read_line_folders(spark, out)


def read_anomaly_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines, then read the folders back into typed rows."""
    out = work_dir(spark, "anomaly-lines")
    al.write_anomaly_lines(_anomalies(spark, tables_dir), out)
    return al.read_anomaly_lines(spark, out)


def detect_fraud_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default detectors over the validated archive; writes anomaly lines and returns the rows.

    The anomaly rows are written once as a table in the shared folder; the
    text lines are produced from that table, and the returned DataFrame
    reads it, so the detection runs a single time.
    """
    out = work_dir(spark, "fraud-batch")
    anomalies = det.detect(tb.archive_events(spark, tables_dir), D)
    anomalies.write.parquet(f"{out}/anomalies")
    found = spark.read.parquet(f"{out}/anomalies")
    al.write_anomaly_lines(found, f"{out}/lines")
    return found
