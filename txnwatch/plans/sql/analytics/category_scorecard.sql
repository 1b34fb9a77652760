SELECT merchant_category,
       row_number() OVER (ORDER BY count(alert_id) DESC, merchant_category NULLS LAST)::INT AS place,
       count(alert_id) AS fraud_count,
       sum(amount) FILTER (alert_id IS NOT NULL) AS fraud_amount,
       avg(amount) FILTER (alert_id IS NOT NULL) AS avg_fraud_amount,
       ((20000 * nullif(count(fraud_type), 0) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS fraud_rate_pct
FROM labelled
GROUP BY merchant_category
HAVING count(alert_id) > 0
QUALIFY place <= 6
