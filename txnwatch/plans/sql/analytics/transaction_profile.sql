SELECT count(*) AS total_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT merchant_category) AS category_count,
       count(DISTINCT user_id) AS unique_users
FROM wallet_transactions
