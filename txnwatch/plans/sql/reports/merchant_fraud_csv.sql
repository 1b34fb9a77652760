SELECT merchant_category, count(*) AS fraud_count,
       (sign(sum(amount))
           * (((200 * abs(sum(amount)))::HUGEINT + count(amount))
               // (2 * nullif(count(amount), 0)))::BIGINT
           * 0.01)::DECIMAL(18, 2) AS avg_fraud_amount,
       sum(amount) AS total_fraud_amount, count(DISTINCT fraud_type) AS fraud_types_count
FROM pairs
GROUP BY merchant_category
