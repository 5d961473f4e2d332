WITH c AS (
  SELECT ts, home_id, home_name,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e_daily,
         CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS e_total,
         seq
  FROM meter_readings WHERE ts IS NOT NULL
), cut AS (SELECT * FROM c WHERE ts >= TIMESTAMPTZ '2025-01-11 00:00:00+00'), homes AS (
  SELECT DISTINCT home_id FROM (
    SELECT DISTINCT home_id, home_name FROM cut
    ORDER BY home_name ASC NULLS LAST, home_id ASC NULLS LAST LIMIT 2
  )
), chosen AS (SELECT * FROM cut WHERE home_id IN (SELECT home_id FROM homes)), lab AS (
  SELECT home_id, coalesce(first(home_name ORDER BY ts, seq) FILTER (WHERE home_name IS NOT NULL), home_id) AS label
  FROM chosen GROUP BY home_id
), summ AS (
  SELECT home_id, min(ts) AS first_ts, max(ts) AS last_ts,
         last(e_total ORDER BY ts, seq) AS latest_total
  FROM chosen GROUP BY home_id
)
SELECT s.home_id, lab.label, s.first_ts, s.last_ts, s.latest_total, replace(format('{:,.0f}', round_even(latest_total, 0)), ',', ' ') AS latest_total_text
FROM summ s JOIN lab ON s.home_id = lab.home_id
