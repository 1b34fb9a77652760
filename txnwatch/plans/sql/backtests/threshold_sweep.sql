SELECT threshold::INT AS threshold, count(*) FILTER (amount > threshold) AS flagged_count,
       coalesce(sum(amount) FILTER (amount > threshold), 0) AS flagged_amount,
       count(DISTINCT user_id) FILTER (amount > threshold) AS user_count,
       count(*) FILTER (amount > threshold AND verdict) AS confirmed_count,
       count(*) FILTER (amount > threshold AND NOT verdict) AS cleared_count,
       count(*) FILTER (coalesce(amount <= threshold, true) AND verdict) AS missed_count
FROM generate_series(1000, 10000, 1000) thresholds(threshold)
LEFT JOIN (FROM wallet_transactions LEFT JOIN verdicts USING (transaction_id)) ON true
GROUP BY thresholds.threshold
