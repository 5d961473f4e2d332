WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
), dt AS (SELECT DISTINCT source, day_local, timestamp FROM f)
SELECT a.source, a.day_local, a.timestamp,
       (SELECT max(b.timestamp) FROM dt b WHERE b.source = a.source AND b.day_local = a.day_local AND b.timestamp <= a.timestamp - 3600) AS back_ts,
       (SELECT min(b.timestamp) FROM dt b WHERE b.source = a.source AND b.day_local = a.day_local AND b.timestamp >= a.timestamp + 3600) AS forward_ts
FROM dt a
