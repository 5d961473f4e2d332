SELECT vin, reading_ts, latitude, longitude, received_at, seq FROM vehicle_telemetry
