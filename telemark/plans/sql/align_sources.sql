WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
), rd AS (
  SELECT source, CASE WHEN bool_or(day_local = DATE '2024-10-27') THEN DATE '2024-10-27' ELSE max(day_local) END AS day_local FROM f GROUP BY source
)
SELECT rd.source, rd.day_local,
       CASE WHEN bool_or(f.timestamp = 1730030400) THEN CAST(1730030400 AS BIGINT) ELSE max(f.timestamp) END AS timestamp,
       bool_or(f.timestamp = 1730030400) AS exact_match
FROM rd JOIN f ON rd.source = f.source AND rd.day_local = f.day_local GROUP BY rd.source, rd.day_local
