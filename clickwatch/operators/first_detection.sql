SELECT uid, anomaly, min(window_start) AS first_window_start, arg_min(value, window_start) AS first_value,
       count(*) AS flagged_windows
FROM anomalies
GROUP BY uid, anomaly
