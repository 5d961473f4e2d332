SELECT DISTINCT source, timestamp, seq, CAST(octet_length(image_data) AS BIGINT) AS n_bytes,
       CAST(timezone('Europe/Oslo', to_timestamp(timestamp)) AS DATE) AS day_local
FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
