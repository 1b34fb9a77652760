WITH sides AS (
    SELECT received_at::DATE AS day, merchant_category, location, event_time, amount
    FROM first_payments ANTI JOIN wallet_transactions USING (transaction_id)
    UNION ALL
    SELECT NULL, merchant_category, location, event_time, amount FROM wallet_transactions
), binned AS (
    SELECT day, unnest(['merchant_category', 'location', 'hour', 'amount']) AS feature,
           unnest([merchant_category, location, hour(event_time)::VARCHAR,
                   CASE WHEN amount <= 0 THEN 'a' WHEN amount <= 10 THEN 'b'
                        WHEN amount <= 100 THEN 'c' WHEN amount <= 1000 THEN 'd'
                        WHEN amount <= 5000 THEN 'e' WHEN amount > 5000 THEN 'f' END]) AS bin
    FROM sides
), counts AS (
    SELECT received_date, feature, count(*) - count(day) AS stored, count(day) AS fresh
    FROM (SELECT DISTINCT day AS received_date FROM sides WHERE day IS NOT NULL)
        JOIN binned ON day IS NULL OR day = received_date
    GROUP BY received_date, feature, bin
), shares AS (
    SELECT *, (stored + 0.5) / sum(stored + 0.5) OVER all_bins AS p,
           (fresh + 0.5) / sum(fresh + 0.5) OVER all_bins AS q
    FROM counts
    WINDOW all_bins AS (PARTITION BY received_date, feature)
)
SELECT received_date, feature, sum(fresh) AS tx_count, sum(if(stored = 0, fresh, 0)) AS unseen_count,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY received_date, feature
