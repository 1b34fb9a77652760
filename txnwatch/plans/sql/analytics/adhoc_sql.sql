SELECT location, count(*) AS tx_count,
       count(*) FILTER (amount > 5000) AS above_count,
       count(*) FILTER (transaction_id IN (
           SELECT transaction_id FROM fraud_alerts WHERE fraud_type = 'HIGH_VALUE')) AS alerted_count,
       count(*) FILTER (transaction_id IN (
           SELECT transaction_id FROM validated_transactions)) AS validated_count
FROM wallet_transactions
GROUP BY location
