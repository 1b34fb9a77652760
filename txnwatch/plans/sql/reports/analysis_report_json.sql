SELECT 'transactions' AS section, NULL::VARCHAR AS item, total_count AS row_count,
       total_amount AS amount, NULL::DOUBLE AS figure
FROM books
UNION ALL SELECT 'validated', NULL, validated_count, validated_amount, NULL FROM books
UNION ALL SELECT 'fraud_alerts', NULL, alert_count, NULL, NULL FROM books
UNION ALL
SELECT 'fraud_rate_percent', NULL, NULL, NULL,
       coalesce(100 * alert_count / nullif(total_count, 0), 0)
FROM books
UNION ALL
SELECT 'processing_latency', NULL, NULL, NULL, coalesce(avg(epoch(processing_time - event_time)), 0)
FROM wallet_transactions
UNION ALL
SELECT 'detection_latency', NULL, NULL, NULL, coalesce(avg(epoch(detection_time - event_time)), 0)
FROM pairs
UNION ALL
SELECT 'transactions_by_category', merchant_category, count(*), sum(amount), NULL
FROM wallet_transactions GROUP BY merchant_category
UNION ALL
SELECT 'fraud_by_type', fraud_type, count(*), NULL, NULL FROM fraud_alerts GROUP BY fraud_type
UNION ALL
SELECT 'fraud_impact', fraud_type, count(*), sum(amount), NULL FROM pairs GROUP BY fraud_type
UNION ALL
SELECT 'fraud_by_category', merchant_category, count(*), NULL, NULL
FROM pairs GROUP BY merchant_category
