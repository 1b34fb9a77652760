WITH homes AS (
    SELECT user_id, location AS home_location
    FROM wallet_transactions WHERE location IS NOT NULL
    GROUP BY user_id, location
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, location) = 1
)
SELECT user_id, count(*) AS tx_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       median(amount::DOUBLE) AS median_amount, count(DISTINCT location) AS location_count,
       home_location, count(*) FILTER (is_flagged) AS flagged_count,
       coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_amount,
       rank() OVER (ORDER BY count(*) FILTER (is_flagged) DESC) AS risk_rank
FROM screened LEFT JOIN homes USING (user_id)
GROUP BY user_id, home_location
