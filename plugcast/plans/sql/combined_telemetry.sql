SELECT asset_id, timestamp, is_plugged_in, soc, _seq, 'device' AS source FROM readings
UNION ALL
SELECT v.vehicle_id, c.interval_start_utc, c.is_plugged_in, c.soc, c.reading_id, 'charger'
FROM charger_readings c JOIN vehicles v ON v.asset_id = c.asset_id
