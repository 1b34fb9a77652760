SELECT merchant_category, count(*) AS fraud_count, sum(amount) AS fraud_amount,
       avg(amount) AS avg_fraud_amount
FROM pairs
GROUP BY ALL
