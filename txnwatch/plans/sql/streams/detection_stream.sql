SELECT DISTINCT transaction_id, user_id, fraud_type, window_start FROM payment_alerts
