SELECT DISTINCT ts, home_id, home_name,
       CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS accumulated_consumption,
       CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS last_meter_consumption,
       received_at, seq, CAST(ts AS DATE) AS reading_date
FROM meter_readings WHERE ts IS NOT NULL
