SELECT received_at::DATE AS received_date, topic_partition,
       count(*) AS message_count,
       count(*) FILTER (outcome = 'rejected') AS rejected_count,
       count(*) FILTER (outcome = 'stored') AS stored_count,
       count(*) FILTER (outcome = 'resent') AS resent_count,
       count(*) FILTER (outcome = 'new') AS new_count,
       coalesce(sum(amount) FILTER (outcome = 'new'), 0) AS new_amount
FROM (
    SELECT *,
           CASE WHEN NOT is_valid THEN 'rejected'
                WHEN transaction_id IN (SELECT transaction_id FROM wallet_transactions) THEN 'stored'
                WHEN message_id IN (SELECT message_id FROM first_payments) THEN 'new'
                ELSE 'resent' END AS outcome
    FROM parsed
)
GROUP BY ALL
