WITH v AS (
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
), o AS (
  SELECT lat_bin AS olat, lon_bin AS olon, us FROM ct ORDER BY us DESC, lat_bin, lon_bin LIMIT 1
), rep AS (
  SELECT cd.vin, cd.lat_bin, cd.lon_bin, cd.us,
         CAST(cd.lat_bin * 0.0009 AS DECIMAL(10,7)) AS lat_100m,
         CAST(cd.lon_bin * 0.0018 AS DECIMAL(10,7)) AS lon_100m,
         CAST(o.olat * 0.0009 + 0.00045 AS DECIMAL(10,7)) AS origin_lat_100m,
         CAST(o.olon * 0.0018 + 0.0009 AS DECIMAL(10,7)) AS origin_lon_100m,
         CAST(cd.us AS DOUBLE) / 1e6 AS seconds_parked,
         CAST((cd.us + 180000) // 360000 AS DECIMAL(18,0)) / 10000 AS h4,
         CAST(CAST((cd.us + 180000) // 360000 AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4)) AS hours_parked,
         CAST(CAST((cd.us + 43200000) // 86400000 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(10,3)) AS days_parked,
         CAST((cd.lon_bin - o.olon) * 100 AS BIGINT) AS delta_x_m,
         CAST((cd.lat_bin - o.olat) * 100 AS BIGINT) AS delta_y_m,
         CAST(round(sqrt(CAST(((cd.lon_bin - o.olon) * 100) * ((cd.lon_bin - o.olon) * 100)
                            + ((cd.lat_bin - o.olat) * 100) * ((cd.lat_bin - o.olat) * 100) AS DOUBLE))) AS BIGINT) AS distance_m
  FROM cd CROSS JOIN o
)
SELECT CAST(floor(distance_m / 500) * 500 AS BIGINT) AS band_m, CAST(sum(us) AS DOUBLE) / 1e6 AS total_seconds,
       count(DISTINCT (vin IS NULL, vin)) AS vehicles, count(DISTINCT (lat_bin, lon_bin)) AS cells
FROM rep GROUP BY 1
