-- Archive rows per UTC day and status: 'ok' or the first reason a row is unusable.
WITH checked AS (
    SELECT event_ts,
           CASE WHEN uid IS NULL THEN 'null_uid'
                WHEN event_type IS NULL THEN 'null_event_type'
                WHEN event_ts IS NULL THEN 'null_ts'
                WHEN event_ts NOT BETWEEN -2147483648 AND 2147483647 THEN 'ts_out_of_range'
           END AS reason
    FROM event_archive
)
SELECT CASE WHEN reason IS NULL THEN DATE '1970-01-01' + CAST(floor(event_ts / 86400) AS INTEGER) END AS day,
       COALESCE(reason, 'ok') AS status,
       count(*) AS rows
FROM checked
GROUP BY 1, 2
