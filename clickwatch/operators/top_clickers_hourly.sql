SELECT hour, click_rank, uid, clicks
FROM (
    SELECT to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS hour, uid, count(*) AS clicks,
           CAST(row_number() OVER (PARTITION BY ts - ((ts % 3600) + 3600) % 3600 ORDER BY count(*) DESC, uid ASC) AS INTEGER)
               AS click_rank
    FROM live
    WHERE is_click
    GROUP BY ts - ((ts % 3600) + 3600) % 3600, uid
)
WHERE click_rank <= 10
