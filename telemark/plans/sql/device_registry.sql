WITH r AS (
  SELECT 'vehicle' AS kind, translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS device_id, vin AS id, seq, received_at AS heard
  FROM vehicle_telemetry WHERE vin IS NOT NULL
  UNION ALL
  SELECT 'meter', translate(trim(home_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), home_id, seq, received_at FROM meter_readings
  UNION ALL
  SELECT 'camera', source, source, seq, CASE WHEN timestamp >= 0 AND timestamp < 4102444800 THEN make_timestamp(timestamp * 1000000) END FROM images
  UNION ALL
  SELECT 'camera', source, source, NULL, NULL FROM camera_sites
)
SELECT kind, device_id, list_sort(list(DISTINCT id)) AS spellings, count(DISTINCT seq) AS readings, min(heard) AS first_heard, max(heard) AS last_heard
FROM r GROUP BY kind, device_id
