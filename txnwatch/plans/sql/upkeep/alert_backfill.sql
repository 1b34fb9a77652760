SELECT *
FROM (
    SELECT transaction_id, 'IMPOSSIBLE_TRAVEL' AS fraud_type, window_start, user_id, amount
    FROM suspect_transactions
    UNION ALL
    SELECT transaction_id, 'HIGH_VALUE', NULL, user_id, amount
    FROM wallet_transactions WHERE amount > 5000
) ANTI JOIN fraud_alerts USING (transaction_id, fraud_type)
