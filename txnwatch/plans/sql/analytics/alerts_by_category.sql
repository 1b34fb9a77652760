SELECT merchant_category, count(*) AS fraud_count FROM pairs GROUP BY merchant_category
