SELECT coalesce(avg(epoch(processing_time - event_time)), 0) AS avg_latency_seconds
FROM wallet_transactions
