WITH settings AS (
    SELECT *, unnest([2, 3]) AS min_locations
    FROM (VALUES (5, 5), (10, 10), (10, 5), (20, 5), (30, 10)) shapes(size_minutes, slide_minutes)
), placed AS (
    SELECT *,
           time_bucket(to_minutes(slide_minutes), event_time)
               - to_minutes(unnest(range(0, size_minutes, slide_minutes))) AS window_start
    FROM settings JOIN wallet_transactions ON true
), suspect AS (
    SELECT * FROM placed
    QUALIFY count(DISTINCT location) OVER (
        PARTITION BY size_minutes, slide_minutes, min_locations, user_id, window_start
    ) >= min_locations
)
SELECT size_minutes, slide_minutes, min_locations,
       count(DISTINCT (user_id, window_start)) FILTER (user_id IS NOT NULL) AS window_count,
       count(transaction_id) AS alert_count, count(DISTINCT transaction_id) AS tx_count,
       count(DISTINCT user_id) AS user_count
FROM settings LEFT JOIN suspect USING (size_minutes, slide_minutes, min_locations)
GROUP BY ALL
