-- All four detectors over the window measures, the variance detector included.
SELECT uid, window_start, window_end, 'ctr' AS anomaly, ctr AS value FROM measures WHERE ctr > 0.3
UNION ALL
SELECT uid, window_start, window_end, 'avg_gap', avg_gap FROM measures WHERE avg_gap > 0 AND avg_gap < 1.5
UNION ALL
SELECT uid, window_start, window_end, 'click_delay', avg_delay FROM measures WHERE avg_delay < 2
UNION ALL
SELECT uid, window_start, window_end, 'gap_variance', gap_variance FROM measures
WHERE gap_variance >= 0 AND gap_variance < 1
