WITH decided AS (
    SELECT *, is_fraud IS DISTINCT FROM lag(is_fraud) OVER in_order AS opens
    FROM (SELECT DISTINCT * FROM case_reviews WHERE is_fraud IS NOT NULL)
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY reviewed_at, review_id)
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER in_order)::INT AS version
    FROM decided
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY reviewed_at, review_id)
)
SELECT transaction_id, version, is_fraud, count(*) AS review_count,
       min(review_id) FILTER (opens) AS first_review_id, min(reviewed_at) AS valid_from,
       lead(min(reviewed_at)) OVER (PARTITION BY transaction_id ORDER BY version) AS valid_to
FROM numbered
GROUP BY transaction_id, version, is_fraud
