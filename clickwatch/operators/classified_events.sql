SELECT topic, kafka_partition, kafka_offset, uid, ts,
       CAST(is_click AS INTEGER) AS is_click, 1 - CAST(is_click AS INTEGER) AS is_display
FROM live
