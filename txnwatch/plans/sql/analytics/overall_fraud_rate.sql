SELECT coalesce(100 * alert_count / nullif(total_count, 0), 0) AS fraud_rate_percent FROM books
