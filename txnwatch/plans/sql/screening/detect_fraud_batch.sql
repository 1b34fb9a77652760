SELECT message_id, fraud_type, window_start, transaction_id, user_id FROM payment_alerts
