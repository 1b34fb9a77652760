SELECT alert_id, transaction_id, fraud_type, detection_time, user_id, event_time,
       merchant_category, amount, location
FROM pairs
