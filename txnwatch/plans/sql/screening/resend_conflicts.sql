WITH kept AS (
    SELECT 'ledger' AS kept_from, * FROM wallet_transactions
    UNION ALL BY NAME
    SELECT 'message' AS kept_from, *
    FROM first_payments ANTI JOIN wallet_transactions USING (transaction_id)
)
SELECT p.message_id, transaction_id, kept_from,
       concat_ws(',',
           if(p.user_id IS DISTINCT FROM k.user_id, 'user_id', NULL),
           if(p.event_time IS DISTINCT FROM k.event_time, 'event_time', NULL),
           if(p.merchant_category IS DISTINCT FROM k.merchant_category, 'merchant_category', NULL),
           if(p.amount IS DISTINCT FROM k.amount, 'amount', NULL),
           if(p.location IS DISTINCT FROM k.location, 'location', NULL)) AS changed_fields,
       k.amount AS kept_amount, p.amount AS message_amount
FROM payments p JOIN kept k USING (transaction_id)
WHERE changed_fields <> ''
