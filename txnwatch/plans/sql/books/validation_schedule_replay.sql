WITH seen AS (
    SELECT *,
           time_bucket(
               INTERVAL 6 HOUR, coalesce(processing_time, event_time) - INTERVAL 1 MICROSECOND
           ) + INTERVAL 6 HOUR AS run_time
    FROM screened
), judged AS (
    SELECT *,
           NOT EXISTS (
               FROM fraud_alerts a
               WHERE a.transaction_id = seen.transaction_id
                   AND coalesce(a.detection_time <= run_time, true)) AS passed
    FROM seen
)
SELECT run_time, count(*) AS seen_count, count(*) FILTER (passed) AS validated_count,
       coalesce(sum(amount) FILTER (passed), 0) AS validated_amount,
       count(*) FILTER (passed AND is_flagged) AS premature_count,
       coalesce(sum(amount) FILTER (passed AND is_flagged), 0) AS premature_amount
FROM judged
GROUP BY run_time
