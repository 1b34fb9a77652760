WITH arrivals AS (
    SELECT event_time, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot,
           max(event_time) OVER (
               ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM payments
), marked AS (
    SELECT wait_minutes, event_time, latest - to_minutes(wait_minutes) AS mark,
           (slot + INTERVAL 5 MINUTE <= mark)::INT + (slot + INTERVAL 10 MINUTE <= mark)::INT AS lost
    FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 360, 1440]) AS wait_minutes)
    LEFT JOIN arrivals ON true
)
SELECT wait_minutes, count(event_time) AS message_count,
       count(*) FILTER (event_time < mark) AS behind_count,
       count(*) FILTER (lost = 1) AS lost_one_count,
       count(*) FILTER (lost = 2) AS lost_both_count
FROM marked
GROUP BY ALL
