SELECT source, timestamp, count(DISTINCT seq) AS copies, count(*) AS rows, count(DISTINCT image_data) <= 1 AS same_payload
FROM images WHERE timestamp IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT seq) > 1
