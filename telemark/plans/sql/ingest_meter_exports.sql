WITH d AS (
  SELECT DISTINCT row_id, trim(ts, ' ') AS t, home_id, home_name, trim(accumulated_consumption, ' ') AS a, trim(last_meter_consumption, ' ') AS l FROM meter_exports
), p AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?') THEN t END AS TIMESTAMPTZ) AS instant FROM d
)
SELECT row_id, instant AS ts, home_id, home_name,
       TRY_CAST(CASE WHEN regexp_full_match(a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN a END AS DOUBLE) AS e_daily,
       TRY_CAST(CASE WHEN regexp_full_match(l, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN l END AS DOUBLE) AS e_total
FROM p WHERE instant IS NOT NULL
