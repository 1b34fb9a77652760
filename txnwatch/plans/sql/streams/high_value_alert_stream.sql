SELECT transaction_id, user_id, 'HIGH_VALUE' AS fraud_type, event_time, merchant_category,
       wire_amount AS amount, location
FROM payments
WHERE wire_amount > 5000
QUALIFY row_number() OVER (PARTITION BY transaction_id, user_id ORDER BY message_id) = 1
