WITH v AS (
  SELECT vin, reading_ts, latitude, longitude, seq FROM vehicle_telemetry
  WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), l AS (
  SELECT *, lag(reading_ts) OVER w AS pts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM v WINDOW w AS (PARTITION BY vin ORDER BY reading_ts, seq)
), f AS (
  SELECT *,
         CASE WHEN pts IS NULL OR epoch_us(reading_ts) - epoch_us(pts) >= 300000000 THEN 1 ELSE 0 END AS nw,
         CASE WHEN pts IS NULL OR epoch_us(reading_ts) - epoch_us(pts) >= 300000000 THEN 0.0
              ELSE 2 * 6371008.8 * asin(least(1.0, sqrt(
                     pow(sin((radians(latitude) - radians(plat)) / 2), 2)
                     + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2))))
         END AS leg
  FROM l
), n AS (
  SELECT *, sum(nw) OVER (PARTITION BY vin ORDER BY reading_ts, seq ROWS UNBOUNDED PRECEDING) AS trip FROM f
)
SELECT vin, CAST(trip AS BIGINT) AS trip, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts,
       arg_min(latitude, (reading_ts, seq)) AS start_lat, arg_min(longitude, (reading_ts, seq)) AS start_lon,
       arg_max(latitude, (reading_ts, seq)) AS end_lat, arg_max(longitude, (reading_ts, seq)) AS end_lon,
       count(*) AS fixes, CAST(epoch_us(max(reading_ts)) - epoch_us(min(reading_ts)) AS DOUBLE) / 1e6 AS duration_s,
       sum(leg) AS distance_m
FROM n GROUP BY vin, trip HAVING count(DISTINCT (CAST(floor(latitude / 0.0009::DOUBLE) AS BIGINT), CAST(floor(longitude / 0.0018::DOUBLE) AS BIGINT))) > 1
