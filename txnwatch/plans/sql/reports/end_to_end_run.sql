WITH raised AS (
    SELECT transaction_id, count(DISTINCT (user_id, fraud_type, window_start)) AS alerts
    FROM payment_alerts GROUP BY transaction_id
)
SELECT (SELECT count(*) FROM parsed) AS message_count,
       (SELECT count(*) FROM parsed WHERE NOT is_valid) AS rejected_count,
       coalesce(sum(alerts), 0)::BIGINT AS alert_count,
       count(*) AS total_count, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (alerts IS NULL) AS validated_count,
       coalesce(sum(amount) FILTER (alerts IS NULL), 0) AS validated_amount,
       count(alerts) AS fraud_count,
       coalesce(sum(amount) FILTER (alerts > 0), 0) AS flagged_amount,
       coalesce(sum(amount * alerts), 0) AS fraud_amount,
       abs(total_amount - fraud_amount - validated_amount) < 0.01 AS reconciled
FROM first_payments LEFT JOIN raised USING (transaction_id)
