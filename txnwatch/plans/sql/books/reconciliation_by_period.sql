WITH periods AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) AS period_start,
           count(is_flagged) AS total_count,
           coalesce(sum(amount) FILTER (is_flagged IS NOT NULL), 0) AS total_amount,
           count(*) FILTER (is_flagged) AS flagged_count,
           coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_amount,
           count(*) FILTER (is_flagged IS NULL) AS validated_count,
           coalesce(sum(amount) FILTER (is_flagged IS NULL), 0) AS validated_amount,
           total_amount - flagged_amount - validated_amount AS difference
    FROM (FROM screened UNION ALL BY NAME FROM validated_transactions)
    GROUP BY period_start
)
SELECT *, sum(difference) OVER (ORDER BY period_start) AS running_difference,
       abs(difference) < 0.01 AS reconciled
FROM periods
