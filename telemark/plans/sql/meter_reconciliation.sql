WITH c AS (
  SELECT DISTINCT ts, translate(home_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS home_id, seq,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e,
         CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS l,
         CAST(timezone('Europe/Oslo', ts) AS DATE) AS day_local
  FROM meter_readings WHERE ts IS NOT NULL
), s AS (
  SELECT *, lag(e) OVER (PARTITION BY home_id ORDER BY ts, seq) AS p FROM c
), d AS (
  SELECT home_id, day_local, sum(CASE WHEN e >= p THEN e - p ELSE e END) AS daily_kwh, arg_max(l, (ts, seq)) FILTER (WHERE l IS NOT NULL) AS l
  FROM s GROUP BY home_id, day_local
), t AS (
  SELECT a.home_id, a.day_local, a.daily_kwh, a.l - (SELECT arg_max(b.l, b.day_local) FROM d b WHERE b.home_id = a.home_id AND b.day_local < a.day_local AND b.l IS NOT NULL) AS total_kwh
  FROM d a
)
SELECT home_id, day_local, daily_kwh, total_kwh, daily_kwh - total_kwh AS gap_kwh FROM t
