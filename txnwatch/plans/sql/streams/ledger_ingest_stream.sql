SELECT * EXCLUDE (processing_time), false AS is_new FROM wallet_transactions
UNION ALL
SELECT transaction_id, user_id, event_time, merchant_category, amount, location, true
FROM first_payments ANTI JOIN wallet_transactions USING (transaction_id)
