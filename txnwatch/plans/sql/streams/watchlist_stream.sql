SELECT transaction_id, user_id, event_time, amount, location, flagged_count
FROM first_payments
ANTI JOIN wallet_transactions USING (transaction_id)
JOIN (
    SELECT user_id, count(*) AS flagged_count FROM screened WHERE is_flagged GROUP BY ALL
) USING (user_id)
WHERE flagged_count >= 2
