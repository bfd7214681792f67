-- Usable archive rows as events, repeats included.
SELECT uid, event_type, event_ts AS ts, to_timestamp(event_ts) AS event_time, ip, impression_id,
       event_type = 'click' AS is_click
FROM event_archive
WHERE uid IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
  AND event_ts BETWEEN -2147483648 AND 2147483647
