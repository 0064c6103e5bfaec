, charged AS (
  SELECT v.vehicle_id, c.interval_start_utc AS interval_start, max(is_plugged_in) AS plugged, max(soc) AS soc
  FROM charger_readings c JOIN vehicles v USING (asset_id) WHERE is_plugged_in IS NOT NULL GROUP BY ALL
)
