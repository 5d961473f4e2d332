WITH loc AS (
  SELECT s.source, coalesce(c.lat, 60.3921407) AS lat, coalesce(c.lon, 5.3184211) AS lon, c.source IS NOT NULL AS known
  FROM (SELECT DISTINCT source FROM images) s LEFT JOIN camera_sites c ON s.source = c.source
)
SELECT source, lat, lon, known FROM loc
