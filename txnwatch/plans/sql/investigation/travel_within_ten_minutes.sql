SELECT a.transaction_id, a.user_id, count(*) AS conflict_count,
       min(abs(epoch_us(a.event_time) - epoch_us(b.event_time))) / 1e6 AS nearest_seconds,
       bool_or(abs(epoch(time_bucket(INTERVAL 5 MINUTE, a.event_time)
                         - time_bucket(INTERVAL 5 MINUTE, b.event_time))) <= 300)
           AS caught_by_windows
FROM wallet_transactions a JOIN wallet_transactions b
    ON a.user_id = b.user_id AND a.location <> b.location
    AND b.event_time BETWEEN a.event_time - INTERVAL 10 MINUTE AND a.event_time + INTERVAL 10 MINUTE
GROUP BY ALL
