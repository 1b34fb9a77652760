SELECT * EXCLUDE (alert_id, detection_time), fraud_type IS NOT NULL AS is_fraud FROM labelled
