WITH c AS (
  SELECT ts, home_id, home_name,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e_daily,
         CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS e_total,
         seq
  FROM meter_readings WHERE ts IS NOT NULL
), d AS (
  SELECT *, lag(ts) OVER (PARTITION BY home_id ORDER BY ts, seq) AS pts FROM c
)
SELECT home_id, pts AS gap_start, ts AS gap_end, CAST(epoch_us(ts) - epoch_us(pts) AS DOUBLE) / 3.6e9::DOUBLE AS gap_hours
FROM d WHERE epoch_us(ts) - epoch_us(pts) > 3600000000
