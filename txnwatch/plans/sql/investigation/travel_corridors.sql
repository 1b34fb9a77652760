SELECT from_location, location AS to_location, count(*) AS jump_count,
       count(DISTINCT user_id) AS user_count, avg(gap) / 1e6 AS avg_gap_seconds,
       coalesce(sum(amount), 0) AS total_amount
FROM (
    SELECT *, lag(location) OVER in_order AS from_location,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) AS gap
    FROM wallet_transactions
    WHERE location IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, transaction_id)
)
WHERE from_location <> location AND gap <= 600000000
GROUP BY ALL
