-- Clicks and displays per user in fixed 5-minute windows.
SELECT uid, to_timestamp(ts - ((ts % 300) + 300) % 300) AS window_start,
       to_timestamp(ts - ((ts % 300) + 300) % 300 + 300) AS window_end,
       count(*) FILTER (WHERE is_click) AS clicks,
       count(*) FILTER (WHERE NOT is_click) AS displays
FROM live
GROUP BY 1, 2, 3
