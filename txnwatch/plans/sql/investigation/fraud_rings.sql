WITH RECURSIVE reach(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT r.user_id, l.linked_user_id FROM reach r JOIN links l ON l.user_id = r.other
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size, sum(paid) OVER ring AS ring_amount
FROM (SELECT user_id, min(other) AS ring_id FROM reach GROUP BY ALL)
JOIN (
    SELECT user_id, sum(amount) AS paid
    FROM (SELECT DISTINCT transaction_id, user_id, amount FROM links) GROUP BY ALL
) USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
