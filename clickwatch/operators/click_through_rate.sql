SELECT uid, to_timestamp(ws) AS window_start, to_timestamp(we) AS window_end,
       CAST(count(*) FILTER (WHERE is_click) AS DOUBLE) / count(*) FILTER (WHERE NOT is_click) AS value
FROM placed
GROUP BY uid, ws, we
HAVING count(*) FILTER (WHERE NOT is_click) > 0
