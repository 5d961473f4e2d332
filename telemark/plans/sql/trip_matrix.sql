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
), q AS (
  SELECT vin, t, seq, z AS place FROM f LEFT JOIN zone ON x = lat_bin AND y = lon_bin
), c AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR lag(place) OVER w IS DISTINCT FROM place THEN 1 ELSE 0 END AS new FROM q WINDOW w AS (PARTITION BY vin ORDER BY t, seq)
), r AS (
  SELECT *, sum(new) OVER (PARTITION BY vin ORDER BY t, seq) AS run FROM c
), k AS (
  SELECT vin, run, any_value(place) AS place, min(t) AS a, max(t) AS last FROM r GROUP BY vin, run
), g AS (
  SELECT *, lead(a) OVER (PARTITION BY vin ORDER BY run) AS b FROM k
), y AS (
  SELECT vin, place, a, coalesce(b, last) AS b, lead(place) OVER w AS next_place, lead(a) OVER w AS next_a
  FROM g WHERE place IS NOT NULL AND coalesce(b, last) - a >= 1080000000 WINDOW w AS (PARTITION BY vin ORDER BY run)
), o AS (
  SELECT place, next_place, list(next_a - b ORDER BY next_a - b) AS s, count(*) AS n, count(DISTINCT vin) AS vehicles
  FROM y WHERE next_place <> place GROUP BY ALL
)
SELECT place[1] AS from_zone_lat_bin, place[2] AS from_zone_lon_bin, next_place[1] AS to_zone_lat_bin, next_place[2] AS to_zone_lon_bin,
       n AS trips, vehicles, s[(n + 1) // 2] / 1e6 AS median_s
FROM o
