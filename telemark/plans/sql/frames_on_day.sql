SELECT source, timestamp, seq FROM images
WHERE timestamp >= CAST(epoch(timezone('Europe/Oslo', CAST(DATE '2024-10-27' AS TIMESTAMP))) AS BIGINT) AND timestamp < CAST(epoch(timezone('Europe/Oslo', CAST(DATE '2024-10-28' AS TIMESTAMP))) AS BIGINT)
ORDER BY source, timestamp DESC
