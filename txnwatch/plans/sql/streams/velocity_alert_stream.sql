SELECT user_id, window_start, count(*) AS tx_count, coalesce(sum(amount), 0) AS total_amount,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM payment_windows SEMI JOIN first_payments USING (message_id)
GROUP BY ALL
HAVING count(*) >= 5
