WITH gaps AS (
    SELECT *,
           coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                 + INTERVAL 10 MINUTE, true) AS opens
    FROM first_payments
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS tx_count, count(DISTINCT location) AS location_count,
       coalesce(sum(amount), 0) AS total_amount,
       location_count > 1 OR count(*) FILTER (wire_amount > 5000) > 0 AS is_suspect
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM gaps
)
GROUP BY user_id, session
