WITH RECURSIVE walks(user_id, hops, source_user_id) AS (
    SELECT user_id, 0, user_id
    FROM wallet_transactions JOIN verdicts USING (transaction_id)
    WHERE amount > 5000 AND verdict
    UNION
    SELECT linked_user_id, hops + 1, source_user_id FROM walks JOIN links USING (user_id)
    WHERE hops < (SELECT count(DISTINCT user_id) FROM links)
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY hops, source_user_id) = 1
