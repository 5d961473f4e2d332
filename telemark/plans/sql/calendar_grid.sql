WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
), ms AS (SELECT DISTINCT source, DATE '2024-10-01' AS month_start FROM f), g AS (
  SELECT m.source, m.month_start, CAST(gs AS DATE) AS day
  FROM ms m,
       generate_series(CAST(m.month_start - (isodow(m.month_start) - 1) * INTERVAL 1 DAY AS TIMESTAMP),
                       CAST(last_day(m.month_start) + (7 - isodow(last_day(m.month_start))) * INTERVAL 1 DAY AS TIMESTAMP),
                       INTERVAL 1 DAY) t(gs)
), cnt AS (SELECT source, day_local, count(*) AS n FROM f GROUP BY 1, 2)
SELECT g.source, g.day, CAST(floor(date_diff('day', CAST(g.month_start - (isodow(g.month_start) - 1) * INTERVAL 1 DAY AS DATE), g.day) / 7) AS INTEGER) AS week,
       CAST(isodow(g.day) - 1 AS INTEGER) AS weekday,
       date_trunc('month', g.day) = g.month_start AS in_month,
       CASE WHEN date_trunc('month', g.day) = g.month_start THEN coalesce(cnt.n, 0) ELSE 0 END AS n,
       CASE WHEN date_trunc('month', g.day) = g.month_start THEN coalesce(cnt.n, 0) ELSE 0 END > 0 AS available
FROM g LEFT JOIN cnt ON g.source = cnt.source AND g.day = cnt.day_local
