SELECT user_id, event_time::DATE AS event_date, count(*) AS tx_count, sum(amount) AS total_amount,
       max(amount) AS max_amount, count(*) FILTER (is_flagged) AS flagged_count,
       avg(amount) / 5000 AS closeness
FROM screened
WHERE amount > 0 AND amount <= 5000
GROUP BY user_id, event_date
HAVING sum(amount) > 5000
