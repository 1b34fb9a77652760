WITH suspect AS (
    SELECT *,
           coalesce(window_start > lag(window_start) OVER (PARTITION BY user_id ORDER BY window_start)
                                   + INTERVAL 10 MINUTE, true) AS opens
    FROM (SELECT DISTINCT user_id, window_start FROM suspect_transactions)
), episodes AS (
    SELECT user_id, min(window_start) AS episode_start,
           max(window_start) + INTERVAL 10 MINUTE AS episode_end, count(*) AS window_count
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY window_start) AS episode
        FROM suspect
    )
    GROUP BY user_id, episode
)
SELECT e.*, count(*) AS tx_count, count(DISTINCT location) AS location_count,
       coalesce(sum(amount), 0) AS total_amount
FROM episodes e JOIN wallet_transactions t
    ON t.user_id = e.user_id AND event_time >= episode_start AND event_time < episode_end
GROUP BY ALL
