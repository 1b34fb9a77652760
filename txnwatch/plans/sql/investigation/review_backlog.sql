WITH cases AS (
    SELECT *,
           (SELECT min(reviewed_at) FROM case_reviews r
            WHERE r.transaction_id = s.transaction_id AND is_fraud IS NOT NULL) AS decided_at
    FROM screened s
    WHERE is_flagged
)
SELECT event_time::DATE AS event_date, count(*) AS flagged_count,
       count(*) FILTER (decided_at IS NULL) AS waiting_count,
       coalesce(sum(amount) FILTER (decided_at IS NULL), 0) AS waiting_amount,
       avg(epoch_us(decided_at) - epoch_us(event_time)) / 3.6e9 AS hours_to_decision
FROM cases
GROUP BY event_date
