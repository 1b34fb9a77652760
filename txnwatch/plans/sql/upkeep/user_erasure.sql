WITH erased_users AS (
    SELECT user_id FROM erasure_requests WHERE user_id IS NOT NULL
), erased AS (
    SELECT transaction_id FROM (FROM wallet_transactions UNION ALL FROM validated_transactions)
    WHERE user_id IN (FROM erased_users)
)
SELECT *, rows_before - rows_removed AS rows_after
FROM (
    SELECT 'wallet_transactions' AS table_name, count(*) AS rows_before,
           count(*) FILTER (transaction_id IN (FROM erased)) AS rows_removed
    FROM wallet_transactions
    UNION ALL
    SELECT 'validated_transactions', count(*), count(*) FILTER (transaction_id IN (FROM erased))
    FROM validated_transactions
    UNION ALL
    SELECT 'case_reviews', count(*), count(*) FILTER (transaction_id IN (FROM erased))
    FROM case_reviews
    UNION ALL
    SELECT 'fraud_alerts', count(*),
           count(*) FILTER (transaction_id IN (FROM erased) OR user_id IN (FROM erased_users))
    FROM fraud_alerts
)
