SELECT fraud_type, count(*) AS alert_count, coalesce(sum(amount), 0) AS total_amount
FROM pairs
GROUP BY ALL
