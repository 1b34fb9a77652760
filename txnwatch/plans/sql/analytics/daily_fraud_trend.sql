WITH dates AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE
        AS event_date
    FROM wallet_transactions
), daily AS (
    SELECT c.merchant_category, event_date, count(transaction_id) AS tx_count,
           count(*) FILTER (is_flagged) AS flagged_count,
           coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_amount
    FROM (SELECT DISTINCT merchant_category FROM wallet_transactions) c
    JOIN dates ON true
    LEFT JOIN screened s
        ON s.merchant_category IS NOT DISTINCT FROM c.merchant_category
        AND s.event_time::DATE = event_date
    GROUP BY ALL
)
SELECT *, 100 * sum(flagged_count) OVER week / nullif(sum(tx_count) OVER week, 0)
    AS flagged_percent_7d
FROM daily
WINDOW week AS (PARTITION BY merchant_category ORDER BY event_date ROWS 6 PRECEDING)
