SELECT *,
       CASE WHEN fraud_rate_pct < 5 THEN 'low' WHEN fraud_rate_pct < 10 THEN 'medium' ELSE 'high' END
           AS risk_band
FROM (
    SELECT merchant_category, count(*) AS total_tx, count(fraud_type) AS fraud_tx,
           ((20000 * fraud_tx + total_tx) // (2 * total_tx) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
    FROM labelled
    GROUP BY merchant_category
)
WHERE fraud_tx > 0
