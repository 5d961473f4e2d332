WITH f AS (
  SELECT source, timestamp, seq, timezone('Europe/Oslo', to_timestamp(timestamp)) AS local_ts, CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
  FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
), nd AS (SELECT source, max(day_local) AS day_local FROM f GROUP BY source),
f2 AS (SELECT f.* FROM f JOIN nd ON f.source = nd.source AND f.day_local = nd.day_local),
loc AS (
  SELECT s.source, coalesce(c.lat, 60.3921407) AS lat, coalesce(c.lon, 5.3184211) AS lon, c.source IS NOT NULL AS known
  FROM (SELECT DISTINCT source FROM images) s LEFT JOIN camera_sites c ON s.source = c.source
), sd AS (SELECT source, day_local FROM nd),
s0 AS (
  SELECT sd.source, sd.day_local, loc.lat, loc.lon,
         CAST(date_diff('day', DATE '1970-01-01', sd.day_local) AS DOUBLE) AS dn
  FROM sd JOIN loc ON sd.source = loc.source
), s1 AS (
  SELECT *, (dn + 2440587.5 - 2451545.0) / 36525.0 AS t FROM s0
), s2 AS (
  SELECT *, 280.46646 + t * (36000.76983 + t * 0.0003032) AS ml,
         357.52911 + t * (35999.05029 - t * 0.0001537) AS ma,
         0.016708634 - t * 0.000042037 AS ec, 125.04 - t * 1934.136 AS om FROM s1
), s3 AS (
  SELECT *, ml + (1.914602 - t * 0.004817) * sin(radians(ma)) + 0.019993 * sin(radians(2 * ma))
            + 0.000289 * sin(radians(3 * ma)) - 0.00569 - 0.00478 * sin(radians(om)) AS al,
         23.439291 - t * 0.0130042 + 0.00256 * cos(radians(om)) AS ob FROM s2
), s4 AS (
  SELECT *, asin(sin(radians(ob)) * sin(radians(al))) AS de, pow(tan(radians(ob / 2)), 2) AS y FROM s3
), s5 AS (
  SELECT *, 4 * degrees(1) * (y * sin(radians(2 * ml)) - 2 * ec * sin(radians(ma))
            + 4 * ec * y * sin(radians(ma)) * cos(radians(2 * ml)) - y * y * sin(radians(4 * ml)) / 2
            - 1.25 * ec * ec * sin(radians(2 * ma))) AS eqt,
         (cos(radians(90.833)) - sin(radians(lat)) * sin(de)) / (cos(radians(lat)) * cos(de)) AS ch FROM s4
), s6 AS (
  SELECT *, CASE WHEN ch >= -1 AND ch <= 1 THEN degrees(acos(ch)) END AS ha FROM s5
), sun AS (
  SELECT source, day_local, lat, lon,
         to_timestamp(dn * 86400 + floor((720.0 - 4 * (lon + ha) - eqt) * 60)) AS sunrise,
         to_timestamp(dn * 86400 + floor((720.0 - 4 * (lon - ha) - eqt) * 60)) AS sunset
  FROM s6
), win AS (
  SELECT source, day_local,
         date_trunc('hour', timezone('Europe/Oslo', sunrise)) AS window_start,
         CASE WHEN timezone('Europe/Oslo', sunset) = date_trunc('hour', timezone('Europe/Oslo', sunset))
              THEN timezone('Europe/Oslo', sunset)
              ELSE date_trunc('hour', timezone('Europe/Oslo', sunset)) + INTERVAL 1 HOUR END AS window_end
  FROM sun WHERE sunrise IS NOT NULL AND sunset IS NOT NULL
),
hr AS (
  SELECT f.source, f.day_local, date_trunc('hour', f.local_ts) AS hour_local,
         arg_min(f.timestamp, (f.timestamp, f.seq)) AS timestamp, arg_min(f.seq, (f.timestamp, f.seq)) AS seq
  FROM f2 f JOIN win ON f.source = win.source AND f.day_local = win.day_local
  WHERE f.local_ts BETWEEN win.window_start AND win.window_end
  GROUP BY 1, 2, 3
), mid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, day_local ORDER BY hour_local) AS rn,
           count(*) OVER (PARTITION BY source, day_local) AS n FROM hr
  ) WHERE rn = floor(n / 2) + 1
),
today AS (SELECT CAST(timezone('Europe/Oslo', TIMESTAMPTZ '2025-01-14 12:00:00+00') AS DATE) AS d),
dfr AS (
  SELECT f.source, f.day_local,
         max(f.timestamp) FILTER (WHERE f.day_local = (SELECT d FROM today) AND sun.sunrise IS NOT NULL
             AND f.timestamp >= epoch(sun.sunrise) AND f.timestamp <= epoch(TIMESTAMPTZ '2025-01-14 12:00:00+00')) AS w,
         max(f.timestamp) AS l
  FROM f2 f LEFT JOIN sun ON f.source = sun.source AND f.day_local = sun.day_local
  
  GROUP BY 1, 2
)
SELECT nd.source, nd.day_local, (SELECT count(*) FROM f2 WHERE f2.source = nd.source) AS n_frames,
       coalesce(dfr.w, dfr.l) AS open_ts, mid.timestamp AS middle_ts,
       (SELECT arg_min_null(image_data, i.seq) FROM images i WHERE i.source = nd.source AND i.timestamp = coalesce(dfr.w, dfr.l)) AS open_image,
       (SELECT arg_min_null(image_data, i.seq) FROM images i WHERE i.source = nd.source AND i.timestamp = mid.timestamp) AS middle_image
FROM nd LEFT JOIN dfr ON nd.source = dfr.source AND nd.day_local = dfr.day_local
LEFT JOIN mid ON nd.source = mid.source AND nd.day_local = mid.day_local
