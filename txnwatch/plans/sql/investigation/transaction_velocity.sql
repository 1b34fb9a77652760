SELECT transaction_id,
       count(*) OVER (by_user RANGE INTERVAL 10 MINUTE PRECEDING EXCLUDE GROUP) AS count_10m,
       count(*) OVER (by_user RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP) AS count_24h,
       coalesce(sum(amount) OVER (by_user RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP), 0)
           AS amount_24h,
       (epoch_us(event_time)
           - max(epoch_us(event_time)) OVER (by_user RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)) / 1e6
           AS seconds_since_previous,
       CASE WHEN location IS NOT NULL
           THEN event_time = min(event_time) OVER (PARTITION BY user_id, location)
       END AS is_new_location
FROM wallet_transactions
WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time)
