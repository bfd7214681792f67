-- One row per click with a delay: seconds since the latest display strictly before it in the
-- window, or since the first display when none is earlier; only with two or more displays and
-- for clicks at or before the last display.
, displays AS (
    SELECT uid, ws, count(*) AS m, min(ts) AS d1, max(ts) AS dm FROM placed WHERE NOT is_click GROUP BY uid, ws
),
display_times AS (
    SELECT DISTINCT uid, ws, ts FROM placed WHERE NOT is_click
),
clicks AS (
    SELECT uid, ws, we, ts FROM placed WHERE is_click
)
SELECT c.uid, to_timestamp(c.ws) AS window_start, to_timestamp(c.we) AS window_end, c.ts AS click_ts,
       c.ts - COALESCE(p.ts, d.d1) AS delay_s
FROM clicks c
JOIN displays d ON c.uid = d.uid AND c.ws = d.ws
ASOF LEFT JOIN display_times p ON c.uid = p.uid AND c.ws = p.ws AND c.ts > p.ts
WHERE d.m >= 2 AND c.ts <= d.dm
