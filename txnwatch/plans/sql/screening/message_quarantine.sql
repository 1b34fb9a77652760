SELECT message_id, received_at, payload,
       CASE WHEN body IS NULL THEN 'not_json_object'
            WHEN transaction_id IS NULL THEN 'no_transaction_id'
            WHEN user_id IS NULL THEN 'no_user_id'
            ELSE 'no_event_time' END AS reject_reason
FROM parsed
WHERE NOT is_valid
