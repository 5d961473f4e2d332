WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
)
SELECT source, CASE WHEN bool_or(day_local = DATE '2024-10-27') THEN DATE '2024-10-27' ELSE max(day_local) END AS day_local,
       bool_or(day_local = DATE '2024-10-27') AS is_wanted
FROM f GROUP BY source
