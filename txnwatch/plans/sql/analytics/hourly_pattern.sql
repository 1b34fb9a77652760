SELECT hour(event_time)::INT AS hour_of_day, count(*) AS tx_count, count(fraud_type) AS fraud_count
FROM labelled
GROUP BY ALL
