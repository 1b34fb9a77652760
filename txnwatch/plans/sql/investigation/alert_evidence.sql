SELECT alert_id, fraud_type,
       CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN (body ->> 'amount')::DOUBLE END AS amount,
       CASE WHEN json_type(body, '$.location') = 'VARCHAR' THEN body ->> 'location' END AS location,
       paid.utc AS event_time, opened.utc AS window_start, closed.utc AS window_end,
       CASE WHEN json_type(body, '$.locations') = 'ARRAY' THEN list_sort(list_distinct([
           json_extract_string(entry, '$')
           FOR entry IN json_extract(body, '$.locations[*]') IF json_type(entry) = 'VARCHAR'
       ])) END AS locations
FROM evidence
LEFT JOIN utc_times paid ON paid.text = (body ->> 'event_time')
LEFT JOIN utc_times opened ON opened.text = (body ->> '$.window.start')
LEFT JOIN utc_times closed ON closed.text = (body ->> '$.window.end')
