SELECT grouping(merchant_category) = 0 AS by_category, grouping(location) = 0 AS by_location,
       grouping(event_date) = 0 AS by_date, merchant_category, location, event_date,
       count(*) AS tx_count, coalesce(sum(amount), 0) AS total_amount,
       count(DISTINCT user_id) AS user_count, count(*) FILTER (is_flagged) AS flagged_count,
       coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_amount
FROM (SELECT *, event_time::DATE AS event_date FROM screened)
GROUP BY CUBE (merchant_category, location, event_date)
HAVING count(*) > 0
