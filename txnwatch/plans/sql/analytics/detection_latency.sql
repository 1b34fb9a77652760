SELECT coalesce(avg(epoch(detection_time - event_time)), 0) AS avg_latency_seconds FROM pairs
