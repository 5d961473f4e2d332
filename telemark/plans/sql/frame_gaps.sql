WITH d AS (SELECT DISTINCT source, timestamp FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800),
p AS (SELECT *, lag(timestamp) OVER (PARTITION BY source ORDER BY timestamp) AS pt FROM d)
SELECT source, pt AS gap_start, timestamp AS gap_end, timestamp - pt AS gap_seconds FROM p WHERE timestamp - pt > 21600
