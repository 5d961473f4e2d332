WITH RECURSIVE v AS (
  SELECT vin, reading_ts, latitude, longitude, seq,
         CAST(floor(latitude / 0.0009::DOUBLE) AS BIGINT) AS lat_bin,
         CAST(floor(longitude / 0.0018::DOUBLE) AS BIGINT) AS lon_bin
  FROM vehicle_telemetry
  WHERE reading_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), i AS (
  SELECT *, lead(reading_ts) OVER (PARTITION BY vin ORDER BY reading_ts, seq) AS next_ts FROM v
), cd AS (
  SELECT vin, lat_bin, lon_bin, sum(epoch_us(next_ts) - epoch_us(reading_ts)) AS us
  FROM i WHERE next_ts IS NOT NULL GROUP BY vin, lat_bin, lon_bin
), ct AS (
  SELECT lat_bin, lon_bin, sum(us) AS us, count(*) AS vehicles FROM cd GROUP BY lat_bin, lon_bin
), busy AS (
  SELECT lat_bin AS x, lon_bin AS y FROM ct WHERE us >= 3600000000
), reach AS (
  SELECT x, y, x AS zx, y AS zy FROM busy
  UNION
  SELECT b.x, b.y, r.zx, r.zy FROM reach r JOIN busy b ON abs(b.x - r.x) <= 1 AND abs(b.y - r.y) <= 1
), zone AS (
  SELECT x, y, min((zx, zy)) AS z FROM reach GROUP BY x, y
), f AS (
  SELECT DISTINCT translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin, epoch_us(reading_ts) AS t, seq, lat_bin, lon_bin
  FROM v WHERE vin IS NOT NULL AND reading_ts >= TIMESTAMP '1971-01-01'
), s AS (
  SELECT vin, t AS a, lead(t) OVER (PARTITION BY vin ORDER BY t, seq) AS b, lat_bin AS x, lon_bin AS y FROM f
), p AS (
  SELECT z, vin, a, b FROM s JOIN zone USING (x, y) WHERE b > a
), e AS (
  SELECT DISTINCT z, t FROM (SELECT z, a AS t FROM p UNION ALL SELECT z, b FROM p)
), g AS (
  SELECT z, t, lead(t) OVER (PARTITION BY z ORDER BY t) AS u FROM e
), n AS (
  SELECT g.z, g.t, g.u, count(*) AS vehicles FROM g JOIN p ON p.z = g.z AND p.a <= g.t AND g.t < p.b GROUP BY ALL
), m AS (
  SELECT *, max(vehicles) OVER (PARTITION BY z) AS most FROM n
)
SELECT z[1] AS zone_lat_bin, z[2] AS zone_lon_bin, most AS peak_vehicles, make_timestamp(min(t)) AS peak_start, sum(u - t) / 1e6 AS peak_seconds
FROM m WHERE vehicles = most GROUP BY z, most
