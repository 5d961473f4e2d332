WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
)
SELECT source, day_local, count(*) AS n FROM f WHERE year(day_local) = 2024 AND month(day_local) = 10 GROUP BY 1, 2
