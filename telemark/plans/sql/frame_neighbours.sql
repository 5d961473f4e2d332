WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
), dt AS (SELECT DISTINCT source, day_local, timestamp FROM f)
SELECT source, day_local, timestamp,
       count(*) OVER (PARTITION BY source, day_local) - row_number() OVER (PARTITION BY source, day_local ORDER BY timestamp) AS position,
       lag(timestamp) OVER (PARTITION BY source, day_local ORDER BY timestamp) AS prev_ts,
       lead(timestamp) OVER (PARTITION BY source, day_local ORDER BY timestamp) AS next_ts,
       lag(timestamp) OVER (PARTITION BY source, day_local ORDER BY timestamp) IS NOT NULL AS has_prev,
       lead(timestamp) OVER (PARTITION BY source, day_local ORDER BY timestamp) IS NOT NULL AS has_next
FROM dt
