WITH RECURSIVE f AS (
  SELECT DISTINCT translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin, epoch_us(reading_ts) AS t, seq,
         CAST(floor(latitude / 0.0009::DOUBLE) AS BIGINT) AS a, CAST(floor(longitude / 0.0018::DOUBLE) AS BIGINT) AS b
  FROM vehicle_telemetry
  WHERE vin IS NOT NULL AND reading_ts >= TIMESTAMP '1971-01-01' AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), i AS (
  SELECT *, lead(t) OVER (PARTITION BY vin ORDER BY t, seq) - t AS us FROM f
), e AS (
  SELECT vin, a, b, sum(us) AS us FROM i GROUP BY ALL HAVING sum(us) > 0
), r AS (
  SELECT -1 AS level, vin, a, b, us, 0 AS vehicles FROM e
  UNION ALL
  SELECT level, vin, a, b, us, len(list_distinct(list(vin) OVER (PARTITION BY a, b))) AS vehicles
  FROM (SELECT level + 1 AS level, vin, CASE WHEN level < 0 THEN a ELSE a >> 1 END AS a, CASE WHEN level < 0 THEN b ELSE b >> 1 END AS b, us FROM r WHERE vehicles < 5 AND level < 13)
)
SELECT level, a AS square_lat, b AS square_lon, any_value(vehicles) AS vehicles, sum(us) / 1e6 AS total_seconds FROM r WHERE vehicles >= 5 GROUP BY level, a, b
