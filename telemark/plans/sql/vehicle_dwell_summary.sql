WITH v AS (
  SELECT vin, reading_ts, latitude, longitude, seq,
         CAST(floor(latitude / 0.0009::DOUBLE) AS BIGINT) AS lat_bin,
         CAST(floor(longitude / 0.0018::DOUBLE) AS BIGINT) AS lon_bin
  FROM vehicle_telemetry
  WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), i AS (
  SELECT *, lead(reading_ts) OVER (PARTITION BY vin ORDER BY reading_ts, seq) AS next_ts FROM v
)
SELECT vin, count(*) AS fixes, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       count(DISTINCT CASE WHEN next_ts IS NOT NULL THEN (lat_bin, lon_bin) END) AS cells,
       CAST(coalesce(sum(epoch_us(next_ts) - epoch_us(reading_ts)), 0) AS DOUBLE) / 1e6 AS total_seconds
FROM i GROUP BY vin
