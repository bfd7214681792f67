SELECT topic, kafka_partition, kafka_offset, uid, event_type, ts
FROM live
WHERE (topic = 'clicks' AND NOT is_click) OR (topic = 'displays' AND is_click)
