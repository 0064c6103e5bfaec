, realised AS (
  SELECT asset_id, timestamp, lead(is_plugged_in, 4) OVER w AS actual_plug,
         100.0 - lead(soc, 4) OVER w AS actual_energy_to_full
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
),
forecasts AS (
  SELECT DISTINCT run_id, asset_id, timestamp, model_version, plug_probability, predicted_energy_to_full
  FROM forecast_log
),
outcomes AS (
  SELECT f.run_id, f.asset_id, f.timestamp, f.model_version, f.plug_probability, f.predicted_energy_to_full,
         r.actual_plug, r.actual_energy_to_full, r.actual_energy_to_full - f.predicted_energy_to_full AS residual
  FROM forecasts f LEFT JOIN realised r ON r.asset_id = f.asset_id AND r.timestamp = f.timestamp
)
