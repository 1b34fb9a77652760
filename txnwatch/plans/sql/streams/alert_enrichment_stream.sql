SELECT alert_id, a.transaction_id, fraud_type, t.transaction_id IS NOT NULL AS is_matched,
       merchant_category, amount,
       (epoch_us(detection_time) - epoch_us(event_time)) / 1e6 AS latency_seconds
FROM fraud_alerts a LEFT JOIN wallet_transactions t
    ON t.transaction_id = a.transaction_id
    AND detection_time BETWEEN event_time - INTERVAL 10 MINUTE AND event_time + INTERVAL 60 MINUTE
