SELECT _seq, timestamp, date_trunc('minute', timestamp) AS timestamp_minute,
       date_trunc('minute', timestamp) + INTERVAL 15 MINUTE AS target_time
FROM readings
