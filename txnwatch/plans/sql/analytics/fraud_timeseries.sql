WITH attempts AS (
    SELECT alert_id, date_trunc('hour', event_time) AS hour_start
    FROM pairs WHERE fraud_type IS NOT NULL
)
SELECT hour_start, count(alert_id) AS alert_count
FROM (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM attempts
) LEFT JOIN attempts USING (hour_start)
GROUP BY ALL
