SELECT total_count AS total_transactions, total_amount,
       (SELECT avg(amount) FROM wallet_transactions) AS avg_amount,
       (SELECT count(DISTINCT merchant_category) FROM wallet_transactions) AS category_count,
       high_value_amount AS fraud_amount,
       alert_count AS total_fraud_alerts,
       (SELECT count(DISTINCT fraud_type) FROM fraud_alerts) AS fraud_type_count,
       validated_count, validated_amount,
       total_count - alert_count AS expected_validated,
       expected_validated - validated_count AS validation_gap,
       total_amount - validated_amount - high_value_amount AS amount_reconciliation,
       coalesce(100 * alert_count / nullif(total_count, 0), 0) AS fraud_rate,
       abs(amount_reconciliation) < 100 AS reconciled
FROM books
