SELECT merchant_category, count(*) AS tx_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount
FROM wallet_transactions
GROUP BY ALL
