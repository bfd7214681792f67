SELECT least((10 * clicks) // displays, 20) / 10.0 AS bucket_low, count(*) AS windows, count(DISTINCT uid) AS users
FROM (
    SELECT uid, ws, count(*) FILTER (WHERE is_click) AS clicks, count(*) FILTER (WHERE NOT is_click) AS displays
    FROM placed GROUP BY uid, ws
)
WHERE displays > 0
GROUP BY 1
