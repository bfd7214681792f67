-- Counts and the four measures per user and window, in the original job's form.
, clicks AS (
    SELECT uid, ws, we, ts,
           lead(ts) OVER (PARTITION BY uid, ws ORDER BY ts) AS next_ts
    FROM placed WHERE is_click
),
gaps AS (
    SELECT uid, ws, we, count(*) AS n, max(ts) - min(ts) AS s,
           sum(CASE WHEN next_ts IS NOT NULL THEN (next_ts - ts) * (next_ts - ts) ELSE 0 END) AS q
    FROM clicks GROUP BY uid, ws, we
),
displays AS (
    SELECT uid, ws, count(*) AS m, min(ts) AS d1, max(ts) AS dm FROM placed WHERE NOT is_click GROUP BY uid, ws
),
display_times AS (
    SELECT DISTINCT uid, ws, ts FROM placed WHERE NOT is_click
),
matched AS (
    SELECT c.uid, c.ws, c.ts - COALESCE(p.ts, d.d1) AS delay
    FROM clicks c
    JOIN displays d ON c.uid = d.uid AND c.ws = d.ws
    ASOF LEFT JOIN display_times p ON c.uid = p.uid AND c.ws = p.ws AND c.ts > p.ts
    WHERE d.m >= 2 AND c.ts <= d.dm
),
delays AS (
    SELECT uid, ws, sum(delay) AS dsum, count(*) AS dn FROM matched GROUP BY uid, ws
),
counts AS (
    SELECT uid, ws, we, count(*) FILTER (WHERE is_click) AS clicks, count(*) FILTER (WHERE NOT is_click) AS displays
    FROM placed GROUP BY uid, ws, we
)
SELECT k.uid, to_timestamp(k.ws) AS window_start, to_timestamp(k.we) AS window_end, k.clicks, k.displays,
       CASE WHEN k.displays > 0 THEN CAST(k.clicks AS DOUBLE) / k.displays END AS ctr,
       CASE WHEN g.n > 0 THEN CAST(g.s AS DOUBLE) / g.n END AS avg_gap,
       CASE WHEN g.n = 1 THEN -1.0
            WHEN g.n >= 2 THEN CAST(CAST(g.n AS HUGEINT) * g.q - CAST(g.s AS HUGEINT) * g.s AS DOUBLE)
                               / CAST(CAST(g.n AS HUGEINT) * g.n AS DOUBLE) END AS gap_variance,
       CASE WHEN l.dn > 0 THEN CAST(l.dsum AS DOUBLE) / l.dn END AS avg_delay
FROM counts k
LEFT JOIN gaps g ON k.uid = g.uid AND k.ws = g.ws
LEFT JOIN delays l ON k.uid = l.uid AND k.ws = l.ws
