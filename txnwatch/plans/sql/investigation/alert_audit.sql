SELECT *
FROM (
    SELECT alert_id, a.transaction_id, fraud_type,
           CASE WHEN a.transaction_id IS NULL THEN 'no_transaction_id'
                WHEN t.transaction_id IS NULL THEN 'not_in_ledger'
                WHEN a.user_id <> t.user_id THEN 'other_user'
                WHEN fraud_type = 'HIGH_VALUE' THEN if(amount > 5000, NULL, 'rule_not_met')
                WHEN fraud_type = 'IMPOSSIBLE_TRAVEL' THEN if(
                    t.transaction_id IN (SELECT transaction_id FROM suspect_transactions),
                    NULL, 'rule_not_met')
                ELSE 'unknown_type' END AS finding
    FROM fraud_alerts a LEFT JOIN wallet_transactions t ON t.transaction_id = a.transaction_id
)
WHERE finding IS NOT NULL
