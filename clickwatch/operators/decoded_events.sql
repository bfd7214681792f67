SELECT topic, kafka_partition, kafka_offset, uid, event_type, ts, to_timestamp(ts) AS event_time,
       ip, impression_id, is_click
FROM live
