WITH c AS (
  SELECT ts, home_id, home_name,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e_daily,
         CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS e_total,
         seq
  FROM meter_readings WHERE ts IS NOT NULL
), d AS (
  SELECT *, lag(ts) OVER w AS pts, lag(e_daily) OVER w AS pe
  FROM c WINDOW w AS (PARTITION BY home_id ORDER BY ts, seq)
)
SELECT home_id, seq, ts, pe AS prev_e_daily, e_daily,
       CAST(timezone('Europe/Oslo', ts) AS DATE) <> CAST(timezone('Europe/Oslo', pts) AS DATE) AS at_midnight
FROM d WHERE e_daily IS NOT NULL AND pe IS NOT NULL AND e_daily < pe
