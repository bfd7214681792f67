-- Distinct archive rows with the number of identical copies (null equals null).
SELECT ip, uid, event_type, event_ts, impression_id, count(*) AS copies
FROM event_archive
GROUP BY ip, uid, event_type, event_ts, impression_id
