SELECT *,
       100 * row_count / nullif(sum(row_count) OVER (), 0) AS count_percent,
       100 * amount::DOUBLE / nullif(sum(amount) OVER (), 0) AS amount_percent
FROM (
    SELECT 'Validated' AS status, validated_count AS row_count, validated_amount AS amount FROM books
    UNION ALL
    SELECT 'Fraud', alert_count, high_value_amount FROM books
    UNION ALL
    SELECT 'Pending', greatest(total_count - validated_count - alert_count, 0),
           abs(total_amount - validated_amount - high_value_amount)
    FROM books
)
