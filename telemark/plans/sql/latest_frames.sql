WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source, day_local ORDER BY timestamp DESC, seq ASC) AS rank FROM f
)
SELECT source, day_local, CAST(rank AS INTEGER) AS rank, timestamp, seq, strftime(timezone('Europe/Oslo', to_timestamp(timestamp)), '%Y-%m-%d %H:%M:%S') || ' ' || CASE CAST(epoch(timezone('Europe/Oslo', to_timestamp(timestamp))) - timestamp AS BIGINT) WHEN 3600 THEN 'CET' WHEN 7200 THEN 'CEST' END AS label FROM r WHERE rank <= 10
