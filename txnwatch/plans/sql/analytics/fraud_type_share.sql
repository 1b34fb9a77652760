SELECT scope, fraud_type, alert_count,
       ((2000 * alert_count + in_scope) // (2 * in_scope) * 0.1)::DECIMAL(4, 1) AS share_percent
FROM (
    SELECT scope, fraud_type, count(*) AS alert_count,
           sum(count(*)) OVER (PARTITION BY scope)::BIGINT AS in_scope
    FROM (
        SELECT 'all_alerts' AS scope, fraud_type FROM fraud_alerts
        UNION ALL
        SELECT 'in_ledger', fraud_type FROM pairs WHERE fraud_type IS NOT NULL
    )
    GROUP BY scope, fraud_type
)
