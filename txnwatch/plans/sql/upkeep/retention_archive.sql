SELECT table_name, row_time::DATE AS row_date,
       if(row_time < TIMESTAMP '2024-02-26', 'archive', 'live') AS tier, count(*) AS row_count
FROM (
    SELECT 'wallet_transactions' AS table_name, event_time AS row_time FROM wallet_transactions
    UNION ALL
    SELECT 'validated_transactions', event_time FROM validated_transactions
    UNION ALL
    SELECT 'fraud_alerts', coalesce(event_time, detection_time)
    FROM fraud_alerts LEFT JOIN wallet_transactions USING (transaction_id)
)
GROUP BY ALL
