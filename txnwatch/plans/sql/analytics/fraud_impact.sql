SELECT fraud_type, count(*) AS alert_count, coalesce(sum(amount), 0) AS total_amount,
       coalesce(avg(amount), 0) AS avg_amount, coalesce(max(amount), 0) AS max_amount
FROM fraud_alerts LEFT JOIN wallet_transactions USING (transaction_id)
GROUP BY ALL
