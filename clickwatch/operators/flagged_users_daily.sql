SELECT DATE '1970-01-01' + CAST(floor(epoch(window_end) / 86400) AS INTEGER) AS day, uid,
       count(*) FILTER (WHERE anomaly = 'ctr') AS ctr_windows,
       count(*) FILTER (WHERE anomaly = 'avg_gap') AS avg_gap_windows,
       count(*) FILTER (WHERE anomaly = 'click_delay') AS click_delay_windows,
       min(window_start) AS first_window_start
FROM anomalies
GROUP BY 1, 2
