WITH large AS (
    SELECT amount, date_trunc('hour', coalesce(processing_time, event_time)) AS hour_start,
           NOT EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id
                       AND fraud_type = 'HIGH_VALUE') AS missed
    FROM wallet_transactions t
    WHERE amount > 5000
), weighed AS (
    SELECT *, least(greatest(avg(missed::INT) OVER (), 0.01), 0.2) AS usual,
           ln(if(missed, 0.95 / usual, 0.05 / (1 - usual))) AS log_odds
    FROM large
), up AS (
    SELECT hour_start FROM weighed GROUP BY hour_start HAVING sum(log_odds) <= 0
), down AS (
    SELECT *, (SELECT max(hour_start) FROM up WHERE up.hour_start < w.hour_start) AS last_up
    FROM weighed w ANTI JOIN up USING (hour_start)
)
SELECT min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end,
       count(*) FILTER (missed) AS missed_count, sum(amount) FILTER (missed) AS missed_amount
FROM down
GROUP BY last_up
HAVING sum(log_odds) > ln(10000)
