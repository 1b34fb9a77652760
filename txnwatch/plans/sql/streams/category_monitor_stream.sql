SELECT date_trunc('hour', event_time) AS hour_start, merchant_category, count(*) AS tx_count,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (wire_amount > 5000) AS high_value_count
FROM first_payments
GROUP BY ALL
