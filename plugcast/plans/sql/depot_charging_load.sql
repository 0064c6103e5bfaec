{sessions}
, pairs AS (
  SELECT asset_id, epoch_us(lag(timestamp) OVER w) AS a, epoch_us(timestamp) AS b, soc - lag(soc) OVER w AS rise
  FROM plugged WHERE soc BETWEEN 5 AND 100
  WINDOW w AS (PARTITION BY asset_id, session ORDER BY timestamp)
),
hours AS (
  SELECT *, unnest(generate_series(a // 3600000000, (b - 1) // 3600000000)) AS h FROM pairs WHERE rise > 0
)
SELECT fleet, to_timestamp(h * 3600) AS hour_start,
       sum(rise / 100 * battery_kwh * (least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) / (b - a))
         AS energy_kwh,
       count(DISTINCT hours.asset_id) AS vehicles
FROM hours JOIN vehicles ON vehicle_id = hours.asset_id AND battery_kwh IS NOT NULL
GROUP BY fleet, h
