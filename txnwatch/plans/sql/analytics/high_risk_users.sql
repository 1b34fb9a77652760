SELECT user_id,
       row_number() OVER (ORDER BY count(DISTINCT transaction_id) DESC, user_id)::INT AS place,
       count(DISTINCT transaction_id) AS fraud_count, sum(amount) AS total_fraud_amount,
       count(DISTINCT merchant_category) AS categories_affected
FROM pairs
GROUP BY user_id
HAVING fraud_count >= 2
QUALIFY place <= 10
