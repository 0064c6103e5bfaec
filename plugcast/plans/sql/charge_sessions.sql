{sessions}
, found AS (
  SELECT asset_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS readings,
         first(soc ORDER BY timestamp) FILTER (soc BETWEEN 5 AND 100) AS soc_start,
         last(soc ORDER BY timestamp) FILTER (soc BETWEEN 5 AND 100) AS soc_end
  FROM plugged GROUP BY asset_id, session
)
SELECT f.*, soc_end - soc_start AS soc_gained, (soc_end - soc_start) / 100 * battery_kwh AS energy_kwh
FROM found f LEFT JOIN vehicles v ON v.vehicle_id = f.asset_id
