, f AS (SELECT DISTINCT run_id, asset_id, timestamp, model_version, predicted_energy_to_full FROM forecast_log)
SELECT f.run_id, f.asset_id, f.timestamp, f.model_version, v.fleet, f.predicted_energy_to_full, v.battery_kwh,
       f.predicted_energy_to_full / 100.0 * v.battery_kwh AS predicted_energy_kwh
FROM f LEFT JOIN vehicles v ON v.vehicle_id = f.asset_id
