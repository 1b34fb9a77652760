SELECT transaction_id,
       CASE WHEN t.user_id IS NULL THEN 'not_in_ledger'
            WHEN v.user_id IS NOT NULL AND alerts > 0 THEN 'flagged_and_validated'
            WHEN alerts > 1 THEN 'several_alerts'
            WHEN v.user_id IS NULL AND alerts IS NULL THEN 'pending'
            WHEN v.user_id IS NOT NULL AND t.amount IS DISTINCT FROM v.amount THEN 'amount_differs'
       END AS break_type,
       coalesce(alerts, 0) AS alert_count, t.amount AS ledger_amount, v.amount AS validated_amount,
       coalesce(t.amount, 0)::DECIMAL(38, 2) * (1 - alert_count) - coalesce(v.amount, 0)
           AS difference
FROM wallet_transactions t
FULL JOIN validated_transactions v USING (transaction_id)
LEFT JOIN (SELECT transaction_id, count(*) AS alerts FROM fraud_alerts GROUP BY ALL)
    USING (transaction_id)
WHERE break_type IS NOT NULL
