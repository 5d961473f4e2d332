SELECT vin, reading_ts,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       received_at, seq
FROM vehicle_telemetry WHERE reading_ts IS NOT NULL
