SELECT uid, to_timestamp(ws) AS window_start, to_timestamp(we) AS window_end,
       count(*) FILTER (WHERE is_click) AS clicks,
       count(*) FILTER (WHERE NOT is_click) AS displays
FROM placed
GROUP BY uid, ws, we
