-- Views that the statements of all queries can use.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
           END AS body
    FROM wallet_messages
), fields AS (
    SELECT *,
           body ->> 'transaction_id' AS transaction_id,
           body ->> 'user_id' AS user_id,
           body ->> 'timestamp' AS timestamp_text,
           body ->> 'merchant_category' AS merchant_category,
           CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               THEN (body ->> 'amount')::DOUBLE END AS wire_amount,
           body ->> 'location' AS location
    FROM documents
), evidence AS (
    SELECT *,
           CASE WHEN json_valid(details) THEN
               CASE WHEN json_type(details) = 'OBJECT' THEN details::JSON END
           END AS body
    FROM fraud_alerts
), time_texts AS (
    SELECT timestamp_text AS text FROM fields
    UNION
    SELECT unnest([body ->> 'event_time', body ->> '$.window.start', body ->> '$.window.end'])
    FROM evidence
), utc_times AS (
    SELECT text,
           TRY_CAST(part.local AS TIMESTAMP) - to_minutes(
               coalesce(TRY_CAST(part.sign || part.hours AS INT), 0) * 60
               + coalesce(TRY_CAST(part.sign || part.minutes AS INT), 0)) AS utc
    FROM (
        SELECT text,
               regexp_extract(
                   text,
                   '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                       || '(?:Z|([+-])(\d\d):(\d\d))?$',
                   ['local', 'sign', 'hours', 'minutes']) AS part
        FROM time_texts
    )
), parsed AS (
    SELECT f.*,
           t.utc AS event_time,
           TRY_CAST(wire_amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
           transaction_id IS NOT NULL AND user_id IS NOT NULL AND t.utc IS NOT NULL AS is_valid
    FROM fields f LEFT JOIN utc_times t ON t.text = f.timestamp_text
), payments AS (
    SELECT * EXCLUDE (payload, body, is_valid) FROM parsed WHERE is_valid
), first_payments AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1
), payment_windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM payments
), suspect_payments AS (
    SELECT * FROM payment_windows
    QUALIFY count(DISTINCT location) OVER (PARTITION BY user_id, window_start) > 1
), payment_alerts AS (
    SELECT message_id, 'IMPOSSIBLE_TRAVEL' AS fraud_type, window_start, transaction_id, user_id
    FROM suspect_payments
    UNION ALL
    SELECT message_id, 'HIGH_VALUE', NULL, transaction_id, user_id
    FROM payments WHERE wire_amount > 5000
), ledger_windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM wallet_transactions
), suspect_transactions AS (
    SELECT * FROM ledger_windows
    QUALIFY count(DISTINCT location) OVER (PARTITION BY user_id, window_start) > 1
), labelled AS (
    SELECT t.*, a.alert_id, a.fraud_type, a.detection_time
    FROM wallet_transactions t LEFT JOIN fraud_alerts a USING (transaction_id)
), pairs AS (
    SELECT * FROM labelled WHERE alert_id IS NOT NULL
), verdicts AS (
    SELECT transaction_id, is_fraud AS verdict FROM case_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), screened AS (
    SELECT t.*,
           EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id) AS is_flagged
    FROM wallet_transactions t
), links AS (
    SELECT a.transaction_id, a.amount, a.user_id, b.user_id AS linked_user_id
    FROM wallet_transactions a JOIN wallet_transactions b
        ON a.amount = b.amount AND a.location = b.location AND a.user_id <> b.user_id
        AND date_trunc('hour', a.event_time) = date_trunc('hour', b.event_time)
    WHERE a.amount > 5000
), books AS (
    SELECT (SELECT count(*) FROM wallet_transactions) AS total_count,
           (SELECT coalesce(sum(amount), 0) FROM wallet_transactions) AS total_amount,
           (SELECT count(*) FROM fraud_alerts) AS alert_count,
           (SELECT count(DISTINCT transaction_id) FROM pairs) AS fraud_count,
           (SELECT coalesce(sum(amount), 0) FROM pairs) AS fraud_amount,
           (SELECT coalesce(sum(amount), 0) FROM screened WHERE is_flagged) AS flagged_amount,
           (SELECT coalesce(sum(amount), 0) FROM pairs WHERE fraud_type = 'HIGH_VALUE')
               AS high_value_amount,
           (SELECT count(*) FROM validated_transactions) AS validated_count,
           (SELECT coalesce(sum(amount), 0) FROM validated_transactions) AS validated_amount
)
