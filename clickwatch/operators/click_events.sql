SELECT topic, kafka_partition, kafka_offset, uid, ts, to_timestamp(ts) AS event_time, ip, impression_id
FROM live
WHERE is_click
