SELECT fraud_type, count(*) AS alert_count FROM fraud_alerts GROUP BY ALL
