, typed AS (
    SELECT *,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN try(json_type(txt)) END AS t_all,
           try(json_type(txt, '$.uid')) AS t_uid,
           try(json_type(txt, '$.eventType')) AS t_type,
           try(json_type(txt, '$.timestamp')) AS t_ts,
           try(TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT)) AS ts_value
    FROM texts
),
reasons AS (
    SELECT topic, kafka_partition, kafka_offset, broker_ts, value,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN txt IS NULL THEN 'not_utf8'
                WHEN COALESCE(t_all, '') <> 'OBJECT' THEN 'not_json'
                WHEN COALESCE(t_uid, '') <> 'VARCHAR' OR COALESCE(t_type, '') <> 'VARCHAR' THEN 'bad_field'
                WHEN COALESCE(t_ts, '') NOT IN ('BIGINT', 'UBIGINT')
                     OR NOT COALESCE(ts_value BETWEEN -2147483648 AND 2147483647, FALSE) THEN 'bad_timestamp'
           END AS reason
    FROM typed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
