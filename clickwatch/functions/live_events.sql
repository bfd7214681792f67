-- Live events from both topic tables: each record once, payloads that are
-- UTF-8 JSON objects with string uid and eventType and an integer timestamp
-- in the 32-bit range of whole seconds.
WITH records AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value
    FROM (
        SELECT topic, kafka_partition, kafka_offset, broker_ts, value FROM display_messages
        UNION ALL
        SELECT topic, kafka_partition, kafka_offset, broker_ts, value FROM click_messages
    )
),
texts AS (
    SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
    FROM records
),
objects AS (
    SELECT * FROM texts WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
),
live AS (
    SELECT topic, kafka_partition, kafka_offset, broker_ts,
           json_extract_string(txt, '$.uid') AS uid,
           json_extract_string(txt, '$.eventType') AS event_type,
           CAST(json_extract(txt, '$.timestamp') AS BIGINT) AS ts,
           CASE WHEN json_type(txt, '$.ip') = 'VARCHAR' THEN json_extract_string(txt, '$.ip') END AS ip,
           CASE WHEN json_type(txt, '$.impressionId') = 'VARCHAR' THEN json_extract_string(txt, '$.impressionId') END
               AS impression_id,
           json_extract_string(txt, '$.eventType') = 'click' AS is_click
    FROM objects
    WHERE json_type(txt, '$.uid') = 'VARCHAR'
      AND json_type(txt, '$.eventType') = 'VARCHAR'
      AND json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT) BETWEEN -2147483648 AND 2147483647
),
-- Every live event in each of its six 30-minute windows sliding by 5 minutes.
placed AS (
    SELECT uid, ts, is_click, ws, ws + 1800 AS we
    FROM (
        SELECT uid, ts, is_click, ts - ((ts % 300) + 300) % 300 - 300 * unnest(range(6)) AS ws
        FROM live
    )
)
