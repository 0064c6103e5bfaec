SELECT asset_id, count(*) AS readings, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM readings WHERE asset_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
GROUP BY asset_id
