SELECT *, false_positives / nullif(cleared_count, 0) AS false_positive_rate,
       false_positive_rate
           / nullif(sum(false_positives) OVER () / nullif(sum(cleared_count) OVER (), 0), 0)
           AS rate_ratio
FROM (
    SELECT location, count(*) AS tx_count, count(*) FILTER (is_flagged) AS flagged_count,
           count(*) FILTER (NOT verdict) AS cleared_count,
           count(*) FILTER (is_flagged AND NOT verdict) AS false_positives
    FROM screened LEFT JOIN verdicts USING (transaction_id)
    GROUP BY ALL
)
