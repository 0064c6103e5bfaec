SELECT asset_id, interval_start_utc AS timestamp, is_plugged_in, soc, reading_id AS _seq, charger_id
FROM charger_readings WHERE asset_id IS NOT NULL
