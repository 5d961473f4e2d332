WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
), s AS (SELECT DISTINCT source FROM f), c AS (SELECT source, month(day_local) AS m, count(*) AS n FROM f GROUP BY 1, 2)
SELECT s.source, CAST(g.m AS INTEGER) AS month, strftime(make_date(2000, CAST(g.m AS INTEGER), 1), '%b') AS month_name, coalesce(c.n, 0) AS n
FROM s CROSS JOIN (SELECT unnest(range(1, 13)) AS m) g LEFT JOIN c ON s.source = c.source AND g.m = c.m
