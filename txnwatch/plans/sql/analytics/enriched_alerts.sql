SELECT alert_id, a.transaction_id, fraud_type, detection_time, a.user_id AS alert_user_id,
       t.transaction_id IS NOT NULL AS in_ledger,
       t.user_id, event_time, merchant_category, amount, location
FROM fraud_alerts a LEFT JOIN wallet_transactions t ON t.transaction_id = a.transaction_id
