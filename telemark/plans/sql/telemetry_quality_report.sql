SELECT vin, count(*) AS rows, count(*) - count(DISTINCT seq) AS repeats,
       count(*) FILTER (WHERE reading_ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_position,
       count(*) FILTER (WHERE isnan(latitude) OR isnan(longitude)) AS nan_position,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_position,
       count(*) FILTER (WHERE reading_ts < TIMESTAMPTZ '1971-01-01 00:00:00+00') AS no_clock,
       count(*) FILTER (WHERE reading_ts IS NOT NULL AND epoch_us(received_at) - epoch_us(reading_ts) > 3600000000) AS late
FROM vehicle_telemetry GROUP BY vin
