WITH inserts AS (
    SELECT message_id FROM first_payments ANTI JOIN wallet_transactions USING (transaction_id)
), raised AS (
    SELECT min(message_id) AS message_id
    FROM payments
        ANTI JOIN (FROM fraud_alerts WHERE fraud_type = 'HIGH_VALUE') USING (transaction_id, user_id)
    WHERE wire_amount > 5000
    GROUP BY transaction_id, user_id
)
SELECT message_id, received_at::DATE AS delivery_date, transaction_id, user_id,
       message_id IN (FROM inserts) AS inserted, message_id IN (FROM raised) AS alerted
FROM payments
WHERE message_id IN (FROM inserts UNION FROM raised)
