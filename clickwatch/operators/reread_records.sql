-- Topic record coordinates that occur in two or more rows, with the copy count.
SELECT topic, kafka_partition, kafka_offset, any_value(broker_ts) AS broker_ts, count(*) AS copies
FROM (SELECT * FROM display_messages UNION ALL SELECT * FROM click_messages)
GROUP BY topic, kafka_partition, kafka_offset
HAVING count(*) >= 2
