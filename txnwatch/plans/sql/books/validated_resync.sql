WITH wanted AS (SELECT * EXCLUDE (is_flagged) FROM screened WHERE NOT is_flagged)
SELECT transaction_id,
       if(transaction_id IN (SELECT transaction_id FROM validated_transactions), 'update', 'insert')
           AS change_type,
       * EXCLUDE (transaction_id)
FROM (FROM wanted EXCEPT FROM validated_transactions)
UNION ALL
SELECT transaction_id, 'delete', * EXCLUDE (transaction_id)
FROM validated_transactions ANTI JOIN wanted USING (transaction_id)
