WITH c AS (
  SELECT ts, home_id, home_name,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e_daily,
         CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS e_total,
         seq
  FROM meter_readings WHERE ts IS NOT NULL
), cut AS (SELECT * FROM c WHERE ts >= TIMESTAMPTZ '2025-01-11 00:00:00+00')
SELECT CAST(row_number() OVER (ORDER BY home_name ASC NULLS LAST, home_id ASC NULLS LAST) AS INTEGER) AS rank, home_id, home_name
FROM (SELECT DISTINCT home_id, home_name FROM cut) ORDER BY home_name ASC NULLS LAST, home_id ASC NULLS LAST LIMIT 2
