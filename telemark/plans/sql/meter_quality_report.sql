WITH conf AS (
  SELECT home_id, count(*) AS conflicts FROM (
    SELECT home_id, ts FROM meter_readings WHERE ts IS NOT NULL GROUP BY home_id, ts
    HAVING count(DISTINCT (accumulated_consumption, last_meter_consumption)) > 1
  ) GROUP BY home_id
), base AS (
  SELECT home_id, count(*) AS rows, count(*) - count(DISTINCT seq) AS repeats,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE accumulated_consumption IS NULL OR isnan(accumulated_consumption)) AS null_daily,
         count(*) FILTER (WHERE last_meter_consumption IS NULL OR isnan(last_meter_consumption)) AS null_total,
         count(*) FILTER (WHERE epoch_us(ts) - epoch_us(received_at) > 86400000000) AS future,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late
  FROM meter_readings GROUP BY home_id
)
SELECT b.home_id, rows, repeats, null_ts, null_daily, null_total, coalesce(conflicts, 0) AS conflicts, future, late
FROM base b LEFT JOIN conf ON b.home_id = conf.home_id
