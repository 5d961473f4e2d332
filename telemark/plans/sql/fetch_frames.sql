WITH k AS (
  SELECT DISTINCT source, timestamp FROM images WHERE timestamp IS NOT NULL AND timestamp % 3600 = 0
  UNION SELECT source, CAST(1704067200 AS BIGINT) FROM camera_sites
), w AS (
  SELECT i.source, i.timestamp, i.image_data,
         row_number() OVER (PARTITION BY i.source, i.timestamp ORDER BY i.seq) AS rn
  FROM images i JOIN k ON i.source = k.source AND i.timestamp = k.timestamp
)
SELECT k.source, k.timestamp, w.image_data FROM k LEFT JOIN w ON k.source = w.source AND k.timestamp = w.timestamp AND w.rn = 1
