SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'wallet_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM wallet_transactions
    UNION ALL BY NAME
    SELECT 'fraud_alerts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fraud_alerts
    UNION ALL BY NAME
    SELECT 'validated_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM validated_transactions
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
