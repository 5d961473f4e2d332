WITH c AS (
  SELECT ts, home_id, seq,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e_daily
  FROM meter_readings WHERE ts IS NOT NULL
), d AS (
  SELECT *, lag(e_daily) OVER (PARTITION BY home_id ORDER BY ts, seq) AS pe FROM c
), h AS (
  SELECT home_id, date_trunc('hour', timezone('Europe/Oslo', ts)) AS hour_local,
         sum(CASE WHEN pe IS NOT NULL AND e_daily IS NOT NULL AND e_daily - pe >= 0 THEN e_daily - pe ELSE e_daily END) AS energy_kwh
  FROM d GROUP BY 1, 2
), cells AS (
  SELECT home_id, CAST(isodow(hour_local) - 1 AS INTEGER) AS weekday, CAST(hour(hour_local) AS INTEGER) AS hour,
         count(*) AS hours, avg(energy_kwh) AS mean_kwh, min(energy_kwh) AS min_kwh, max(energy_kwh) AS max_kwh
  FROM h WHERE energy_kwh IS NOT NULL GROUP BY 1, 2, 3
)
SELECT home_id, weekday, hour, hours, mean_kwh, min_kwh, max_kwh,
       CASE WHEN sum(mean_kwh) OVER (PARTITION BY home_id) > 0 THEN mean_kwh / sum(mean_kwh) OVER (PARTITION BY home_id) END AS week_share
FROM cells
