-- One row per click and window: seconds to the next click of the user in the window, 0 for the last.
SELECT uid, to_timestamp(ws) AS window_start, to_timestamp(we) AS window_end, ts AS click_ts,
       COALESCE(lead(ts) OVER (PARTITION BY uid, ws ORDER BY ts), ts) - ts AS gap_s
FROM placed
WHERE is_click
