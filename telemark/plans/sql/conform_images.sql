SELECT source, timestamp, to_timestamp(timestamp) AS ts_utc, image_data, seq FROM images WHERE timestamp IS NOT NULL AND timestamp >= 0 AND timestamp < 4102444800
