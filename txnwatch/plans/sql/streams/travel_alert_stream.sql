WITH deliveries AS (
    SELECT received_at::DATE AS day,
           max(max(event_time)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 2 MINUTE AS mark
    FROM payments
    GROUP BY day
)
SELECT DISTINCT transaction_id, user_id, window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT location) OVER (PARTITION BY user_id, window_start) AS location_count
FROM payment_windows JOIN deliveries ON day = received_at::DATE
WHERE mark IS NULL OR window_end > mark
QUALIFY location_count > 1
