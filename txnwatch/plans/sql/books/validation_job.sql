SELECT *, false AS is_new FROM validated_transactions
UNION ALL
SELECT * EXCLUDE (is_flagged), true
FROM screened ANTI JOIN validated_transactions USING (transaction_id)
WHERE NOT is_flagged
