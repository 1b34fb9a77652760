SELECT merchant_category, count(DISTINCT transaction_id) AS fraud_count,
       coalesce(sum(amount), 0) AS total_fraud_amount
FROM pairs
GROUP BY ALL
