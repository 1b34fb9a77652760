SELECT count(*) AS total_fraud_alerts, count(DISTINCT fraud_type) AS fraud_type_count
FROM fraud_alerts
