SELECT CAST(row_number() OVER (ORDER BY max_events DESC, uid ASC) AS INTEGER) AS skew_rank,
       uid, max_events, max_window_start, windows
FROM (
    SELECT uid, max(n) AS max_events, to_timestamp(arg_max(ws, n * 1e10 - ws)) AS max_window_start, count(*) AS windows
    FROM (SELECT uid, ws, count(*) AS n FROM placed GROUP BY uid, ws)
    GROUP BY uid
)
ORDER BY max_events DESC, uid ASC
LIMIT 20
