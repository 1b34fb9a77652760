SELECT event_time::DATE AS event_date, merchant_category, count(*) AS tx_count,
       count(message_id) AS added_count, coalesce(sum(amount), 0) AS total_amount,
       CASE added_count WHEN 0 THEN 'none' WHEN tx_count THEN 'insert' ELSE 'update' END
           AS change_type
FROM (
    FROM wallet_transactions
    UNION ALL BY NAME
    FROM first_payments ANTI JOIN wallet_transactions USING (transaction_id)
)
GROUP BY event_date, merchant_category
