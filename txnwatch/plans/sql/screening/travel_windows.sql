SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       list_sort(list_distinct(list(location))) AS locations,
       list_sort(list(transaction_id)) AS transaction_ids,
       max(received_at) AS last_received
FROM suspect_payments
GROUP BY user_id, window_start
