SELECT grain, total_amount AS total_ingest, fraud_total, validated_amount AS validated_total,
       total_amount - fraud_total - validated_amount AS difference, abs(difference) < 0.01 AS passed
FROM (
    SELECT *, unnest(['alert', 'transaction']) AS grain,
           unnest([fraud_amount, flagged_amount]) AS fraud_total
    FROM books
)
