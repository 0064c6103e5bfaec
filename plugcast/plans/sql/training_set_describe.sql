{prepared:4}
, long AS (
  SELECT unnest([
    {'column': 'is_plugged_in', 'v': is_plugged_in::DOUBLE}, {'column': 'soc', 'v': soc},
    {'column': 'time_diff_minutes', 'v': time_diff_minutes}, {'column': 'soc_delta', 'v': soc_delta},
    {'column': 'hour', 'v': hour::DOUBLE}, {'column': 'day_of_week', 'v': day_of_week::DOUBLE},
    {'column': 'soc_lag_1', 'v': soc_lag_1}, {'column': 'soc_lag_2', 'v': soc_lag_2},
    {'column': 'soc_lag_3', 'v': soc_lag_3}, {'column': 'plug_future', 'v': plug_future::DOUBLE},
    {'column': 'soc_future', 'v': soc_future},
    {'column': 'energy_to_full_future', 'v': energy_to_full_future}], recursive := true)
  FROM prepared
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM long GROUP BY "column"
