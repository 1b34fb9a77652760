SELECT message_id, transaction_id, user_id, timestamp_text, event_time, merchant_category,
       wire_amount, amount, location
FROM parsed
