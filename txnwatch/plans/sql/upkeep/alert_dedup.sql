SELECT alert_id, transaction_id, user_id, fraud_type, utc AS window_start, detection_time,
       count(*) OVER same AS copies
FROM evidence LEFT JOIN utc_times ON text = (body ->> '$.window.start')
WINDOW same AS (
    PARTITION BY transaction_id, user_id, fraud_type, utc,
                 if(transaction_id IS NULL, alert_id, NULL))
QUALIFY alert_id = min(alert_id) OVER same
