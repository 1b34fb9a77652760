SELECT total_count, total_amount, fraud_count, fraud_amount,
       coalesce(100 * fraud_count / nullif(total_count, 0), 0) AS fraud_percent,
       validated_count, validated_amount,
       total_count - fraud_count AS expected_validated,
       abs(expected_validated - validated_count) AS count_difference,
       abs(total_amount - fraud_amount - validated_amount) AS amount_difference,
       amount_difference < 0.01 AS reconciled
FROM books
