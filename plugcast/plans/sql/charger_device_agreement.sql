{charger_intervals}
SELECT g.vehicle_id, interval_start, plugged AS charger_plugged, count(r.timestamp) AS device_readings,
       count(r.timestamp) FILTER (r.is_plugged_in = plugged) AS agreeing,
       count(r.timestamp) FILTER (r.is_plugged_in = plugged) / nullif(count(r.timestamp), 0) AS agreement
FROM charged g LEFT JOIN clean r ON r.asset_id = g.vehicle_id AND r.is_plugged_in IS NOT NULL
  AND r.timestamp >= interval_start AND r.timestamp < interval_start + INTERVAL 15 MINUTE
GROUP BY g.vehicle_id, interval_start, plugged
