, ordered AS (
  SELECT asset_id, timestamp, is_plugged_in, soc, _seq,
         (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 60000000.0 AS time_diff_minutes,
         lag(soc, 1) OVER w AS soc_lag_1, lag(soc, 2) OVER w AS soc_lag_2, lag(soc, 3) OVER w AS soc_lag_3,
         lead(is_plugged_in, {horizon}) OVER w AS plug_future, lead(soc, {horizon}) OVER w AS soc_future,
         count(*) OVER (PARTITION BY asset_id) AS n
  FROM readings WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
),
features AS (
  SELECT asset_id, timestamp, is_plugged_in, soc, _seq, time_diff_minutes,
         coalesce(time_diff_minutes > 240, false) AS gap_flag,
         CASE WHEN coalesce(time_diff_minutes > 240, false) THEN NULL ELSE soc - soc_lag_1 END AS soc_delta,
         hour(timestamp)::INT AS hour, (isodow(timestamp) - 1)::INT AS day_of_week,
         soc_lag_1, soc_lag_2, soc_lag_3, plug_future, soc_future, 100.0 - soc_future AS energy_to_full_future
  FROM ordered WHERE n >= 20
),
prepared AS (
  SELECT * FROM features
  WHERE time_diff_minutes IS NOT NULL AND soc IS NOT NULL AND is_plugged_in IS NOT NULL
    AND soc_delta IS NOT NULL AND soc_lag_1 IS NOT NULL AND soc_lag_2 IS NOT NULL AND soc_lag_3 IS NOT NULL
    AND plug_future IS NOT NULL AND soc_future IS NOT NULL
)
