SELECT merchant_category, false AS is_total, coalesce(sum(amount), 0) AS total_amount
FROM screened
WHERE NOT is_flagged AND merchant_category IS NOT NULL
GROUP BY merchant_category
UNION ALL
SELECT NULL, true, coalesce(sum(amount), 0) FROM screened WHERE NOT is_flagged
