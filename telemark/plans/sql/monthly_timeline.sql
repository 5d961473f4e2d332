WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
)
SELECT source, CAST(date_trunc('month', day_local) AS DATE) AS month_start, strftime(date_trunc('month', day_local), '%Y-%m') AS label, count(*) AS n
FROM f GROUP BY 1, 2, 3
