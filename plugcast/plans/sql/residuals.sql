{outcomes}
SELECT run_id, asset_id, timestamp, predicted_energy_to_full, residual FROM outcomes WHERE residual IS NOT NULL
