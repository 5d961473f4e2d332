WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
)
SELECT source, seq, timestamp, local_ts, day_local, strftime(timezone('Europe/Oslo', to_timestamp(timestamp)), '%Y-%m-%d %H:%M:%S') || ' ' || CASE CAST(epoch(timezone('Europe/Oslo', to_timestamp(timestamp))) - timestamp AS BIGINT) WHEN 3600 THEN 'CET' WHEN 7200 THEN 'CEST' END AS label,
       CAST(epoch(timezone('Europe/Oslo', CAST(day_local AS TIMESTAMP))) AS BIGINT) AS day_start, CAST(epoch(timezone('Europe/Oslo', CAST(day_local + INTERVAL 1 DAY AS TIMESTAMP))) AS BIGINT) AS day_end
FROM f
