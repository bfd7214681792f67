"""Reference SQL kept beside the jobs it states, as DuckDB text over the named tables.

Live-event statements share one decoding prelude (``functions/live_events.sql``)
that defines the ``live`` events and their ``placed`` sliding windows.
"""

from __future__ import annotations

from importlib import resources

# Job name -> (package, file) of a self-contained statement.
STANDALONE_SQL = {
    "event_log_ctr_anomalies": ("clickwatch.sources", "event_log_ctr_anomalies.sql"),
    "dedup_archive_events": ("clickwatch.sources", "archive_copies.sql"),
    "archive_quality_report": ("clickwatch.sources", "archive_quality.sql"),
    "duplicate_messages": ("clickwatch.operators", "reread_records.sql"),
    "clean_archive_events": ("clickwatch.sources", "clean_archive_events.sql"),
}

# Job name -> (package, file) of a statement over the live-event prelude.
LIVE_SQL = {
    "decode_messages": ("clickwatch.operators", "decoded_events.sql"),
    "click_display_counts": ("clickwatch.operators", "window_counts.sql"),
    "ctr": ("clickwatch.operators", "click_through_rate.sql"),
    "user_window_measures": ("clickwatch.operators", "window_measures.sql"),
    "click_gaps": ("clickwatch.operators", "click_gap_rows.sql"),
    "click_delays": ("clickwatch.operators", "click_delay_rows.sql"),
    "tumbling_windows": ("clickwatch.operators", "tumbling_counts.sql"),
}


def _read(package: str, filename: str) -> str:
    return resources.files(package).joinpath(filename).read_text()


def _statement(package: str, filename: str) -> str:
    """A statement's text without its comment lines."""
    text = _read(package, filename)
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL that states the result of job ``name``.

    A statement over live events either is a final SELECT, or starts with
    ``,`` and adds its own CTEs to the prelude's list before its SELECT.
    """
    if name in STANDALONE_SQL:
        return _read(*STANDALONE_SQL[name])
    prelude = _read("clickwatch.functions", "live_events.sql")
    if name in LIVE_SQL:
        return prelude + _statement(*LIVE_SQL[name])
    if name == "detect_anomalies":
        return _over_measures(prelude, _statement("clickwatch.operators", "default_anomalies.sql"))
    if name in ANOMALY_REPORTS:
        anomalies = _statement("clickwatch.operators", "default_anomalies.sql")
        body = _over_measures(prelude, anomalies)
        cut = body.rindex("\nSELECT uid, window_start, window_end, 'ctr'")
        return body[:cut] + ",\nanomalies AS (" + body[cut + 1 :] + ")\n" + _statement(*ANOMALY_REPORTS[name])
    if name in LIVE_REPORTS:
        return prelude + _statement(*LIVE_REPORTS[name])
    if name == "delay_histogram":
        delays = _statement(*LIVE_SQL["click_delays"])
        cut = delays.rindex("\nSELECT ")
        return (
            prelude + delays[:cut] + ",\ndelays AS (" + delays[cut + 1 :] + ")\n"
            + "SELECT delay_s, count(*) AS clicks, count(DISTINCT uid) AS users FROM delays GROUP BY delay_s"
        )
    if name == "detect_fraud_with_variance":
        return _over_measures(prelude, _statement("clickwatch.operators", "all_anomalies.sql"))
    if name in MEASURE_ROWS:
        column, condition = MEASURE_ROWS[name]
        where = f"{column} IS NOT NULL" + (f" AND {condition.format(v=column)}" if condition else "")
        select = f"SELECT uid, window_start, window_end, {column} AS value FROM measures WHERE {where}"
        return _over_measures(prelude, select)
    raise KeyError(name)


# Report name -> statement over an ``anomalies`` CTE of the default detectors.
ANOMALY_REPORTS = {
    "anomaly_hourly_counts": ("clickwatch.operators", "anomaly_hourly_counts.sql"),
    "first_detection": ("clickwatch.operators", "first_detection.sql"),
    "flagged_users_daily": ("clickwatch.operators", "flagged_users_daily.sql"),
}

# Report name -> statement over the live-event prelude.
LIVE_REPORTS = {
    "ctr_histogram": ("clickwatch.operators", "ctr_histogram.sql"),
    "user_activity_summary": ("clickwatch.operators", "user_activity_summary.sql"),
    "top_clickers_hourly": ("clickwatch.operators", "top_clickers_hourly.sql"),
    "classify_events": ("clickwatch.operators", "classified_events.sql"),
    "click_events": ("clickwatch.operators", "click_events.sql"),
    "topic_payload_mismatch": ("clickwatch.operators", "topic_payload_mismatch.sql"),
    "quarantine_messages": ("clickwatch.operators", "quarantined_records.sql"),
    "hot_user_windows": ("clickwatch.operators", "hot_user_windows.sql"),
}

# Job name -> (measure column, flag condition on it or None) for one-measure jobs.
MEASURE_ROWS = {
    "avg_click_gap": ("avg_gap", None),
    "click_gap_variance": ("gap_variance", None),
    "avg_click_delay": ("avg_delay", None),
    "ctr_anomalies": ("ctr", "{v} > 0.3"),
    "click_gap_anomalies": ("avg_gap", "{v} > 0 AND {v} < 1.5"),
    "click_delay_anomalies": ("avg_delay", "{v} < 2"),
    "gap_variance_anomalies": ("gap_variance", "{v} >= 0 AND {v} < 1"),
}


def _over_measures(prelude: str, select: str) -> str:
    """``select`` over a ``measures`` CTE holding the window measures statement."""
    measures = _statement(*LIVE_SQL["user_window_measures"])
    cut = measures.rindex("\nSELECT ")
    return prelude + measures[:cut] + ",\nmeasures AS (" + measures[cut + 1 :] + ")\n" + select
