WITH c AS (
  SELECT ts, home_id, home_name,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e_daily,
         CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS e_total,
         seq
  FROM meter_readings WHERE ts IS NOT NULL
), lab AS (
  SELECT home_id, coalesce(first(home_name ORDER BY ts, seq) FILTER (WHERE home_name IS NOT NULL), home_id) AS label
  FROM c GROUP BY home_id
)
SELECT home_id, label FROM lab
