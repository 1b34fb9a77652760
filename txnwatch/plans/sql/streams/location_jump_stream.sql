SELECT transaction_id, user_id, location, previous.id AS previous_transaction_id,
       previous.place AS previous_location,
       (epoch_us(event_time) - epoch_us(previous.paid)) / 1e6 AS gap_seconds
FROM (
    SELECT *,
           max({'paid': event_time, 'arrival': message_id, 'id': transaction_id, 'place': location})
               OVER (PARTITION BY user_id ORDER BY message_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM first_payments
    WHERE location IS NOT NULL
)
WHERE previous_location <> location AND abs(gap_seconds) <= 600
