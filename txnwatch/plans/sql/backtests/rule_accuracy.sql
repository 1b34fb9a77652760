WITH judged AS (
    SELECT verdict,
           count(*) FILTER (fraud_type = 'HIGH_VALUE') > 0 AS high_value,
           count(*) FILTER (fraud_type = 'IMPOSSIBLE_TRAVEL') > 0 AS travel
    FROM labelled JOIN verdicts USING (transaction_id)
    GROUP BY transaction_id, verdict
), by_rule AS (
    SELECT rule_name, verdict,
           CASE rule_name WHEN 'HIGH_VALUE' THEN high_value WHEN 'IMPOSSIBLE_TRAVEL' THEN travel
               WHEN 'EITHER' THEN high_value OR travel ELSE high_value AND travel END AS flagged
    FROM (SELECT unnest(['HIGH_VALUE', 'IMPOSSIBLE_TRAVEL', 'EITHER', 'BOTH']) AS rule_name)
    LEFT JOIN judged ON true
)
SELECT rule_name, count(*) FILTER (flagged AND verdict) AS true_positives,
       count(*) FILTER (flagged AND NOT verdict) AS false_positives,
       count(*) FILTER (NOT flagged AND verdict) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT verdict) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM by_rule
GROUP BY rule_name
