WITH b AS (
  SELECT CAST(epoch(timezone('Europe/Oslo', TIMESTAMP '2024-10-27 00:00:00')) AS BIGINT) AS lo,
         CAST(epoch(timezone('Europe/Oslo', TIMESTAMP '2024-10-28 00:00:00')) AS BIGINT) AS hi
), r AS (
  SELECT 'camera' AS kind, source AS device, timestamp AS s, coalesce(octet_length(image_data), 0) AS bytes FROM images
  UNION ALL SELECT 'meter', home_id, epoch_us(ts) // 1000000, 0 FROM meter_readings
  UNION ALL SELECT 'vehicle', vin, epoch_us(reading_ts) // 1000000, 0 FROM vehicle_telemetry
)
SELECT kind, device, count(*) AS rows, sum(bytes) AS payload_bytes, min(s) AS first_s, max(s) AS last_s
FROM r, b WHERE s >= lo AND s < hi GROUP BY kind, device
