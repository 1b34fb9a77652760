SELECT *
FROM wallet_transactions t
WHERE NOT EXISTS (
    FROM fraud_alerts a
    WHERE a.transaction_id = t.transaction_id
        AND detection_time BETWEEN event_time - INTERVAL 15 MINUTE
                               AND event_time + INTERVAL 15 MINUTE
)
