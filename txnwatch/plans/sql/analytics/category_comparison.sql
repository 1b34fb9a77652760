SELECT t.*, coalesce(fraud_count, 0) AS fraud_count, fraud_amount, avg_fraud_amount
FROM (
    SELECT merchant_category, count(*) AS tx_count, sum(amount) AS total_amount,
           avg(amount) AS avg_amount
    FROM wallet_transactions GROUP BY ALL
) t LEFT JOIN (
    SELECT merchant_category, count(*) AS fraud_count, sum(amount) AS fraud_amount,
           avg(amount) AS avg_fraud_amount
    FROM pairs GROUP BY ALL
) f ON f.merchant_category IS NOT DISTINCT FROM t.merchant_category
