-- Users of a generic event log whose click-through rate is above 0.3 in a
-- 30-minute window sliding by 5 minutes (windows start at multiples of 300 s).
WITH ev AS (
    SELECT CAST(user_id AS VARCHAR) AS uid,
           COALESCE(event_type = 'click', FALSE) AS is_click,
           CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS t
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
placed AS (
    SELECT uid, is_click, t - ((t % 300) + 300) % 300 - 300 * k AS ws
    FROM (SELECT uid, is_click, t, unnest(range(6)) AS k FROM ev)
),
counts AS (
    SELECT uid, ws,
           count(*) FILTER (WHERE is_click) AS clicks,
           count(*) FILTER (WHERE NOT is_click) AS displays
    FROM placed
    GROUP BY uid, ws
)
SELECT uid, to_timestamp(ws) AS window_start, to_timestamp(ws + 1800) AS window_end,
       CAST(clicks AS DOUBLE) / displays AS value
FROM counts
WHERE displays > 0 AND CAST(clicks AS DOUBLE) / displays > 0.3
