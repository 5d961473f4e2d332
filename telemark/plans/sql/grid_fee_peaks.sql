WITH RECURSIVE c AS (
  SELECT ts, translate(home_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS home_id, home_name,
         CASE WHEN isnan(accumulated_consumption) THEN NULL ELSE accumulated_consumption END AS e_daily,
         CASE WHEN isnan(last_meter_consumption) THEN NULL ELSE last_meter_consumption END AS e_total,
         seq
  FROM meter_readings WHERE ts IS NOT NULL AND ts <= received_at + INTERVAL 1 DAY
), d AS (
  SELECT *, lag(ts) OVER w AS pts, lag(e_daily) OVER w AS pe
  FROM c WINDOW w AS (PARTITION BY home_id ORDER BY ts, seq)
), dd AS (
  SELECT home_id, seq, ts, pts, e_daily, e_total, home_name,
         CAST(epoch_us(ts) - epoch_us(pts) AS DOUBLE) / 1e6::DOUBLE / 3600.0::DOUBLE AS dt_h,
         CASE WHEN pe IS NOT NULL AND e_daily IS NOT NULL AND e_daily - pe >= 0 THEN e_daily - pe ELSE e_daily END AS de
  FROM d
), p AS (
  SELECT *, CASE WHEN dt_h > 0 AND de IS NOT NULL THEN de / dt_h END AS raw_kw,
         row_number() OVER (PARTITION BY home_id ORDER BY ts, seq) AS rn
  FROM dd
), h AS (
  SELECT home_id, rn, seq, ts, pts, e_daily, raw_kw, raw_kw AS p_kw FROM p WHERE rn = 1
  UNION ALL
  SELECT p.home_id, p.rn, p.seq, p.ts, p.pts, p.e_daily, p.raw_kw,
         CASE WHEN p.raw_kw IS NULL THEN h.p_kw
              WHEN h.p_kw IS NULL OR abs(p.raw_kw - h.p_kw) <= 10.0 THEN p.raw_kw
              ELSE h.p_kw END
  FROM h JOIN p ON p.home_id = h.home_id AND p.rn = h.rn + 1
), s AS (
  SELECT home_id, epoch_us(pts) AS a, epoch_us(ts) AS b, p_kw FROM h WHERE p_kw IS NOT NULL AND ts > pts
), o AS (
  SELECT home_id, a, b, p_kw, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS hour FROM s
), k AS (
  SELECT home_id, CAST(timezone('Europe/Oslo', to_timestamp(hour * 3600)) AS DATE) AS day, hour,
         sum(p_kw * (least(b, (hour + 1) * 3600000000) - greatest(a, hour * 3600000000)) / 3.6e9) AS kwh
  FROM o GROUP BY home_id, hour
), x AS (
  SELECT home_id, date_trunc('month', day) AS month, day, max(kwh) AS kwh FROM k GROUP BY ALL
), y AS (
  SELECT *, row_number() OVER (PARTITION BY home_id, month ORDER BY kwh DESC) AS place FROM x
)
SELECT home_id, CAST(month AS DATE) AS month, count(*) AS days, max(kwh) AS peak_kwh, avg(kwh) FILTER (WHERE place <= 3) AS fee_kwh FROM y GROUP BY home_id, month
