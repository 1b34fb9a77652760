SELECT merchant_category, count(*) AS fraud_count
FROM pairs
WHERE fraud_type IS NOT NULL AND merchant_category IS NOT NULL
GROUP BY ALL
