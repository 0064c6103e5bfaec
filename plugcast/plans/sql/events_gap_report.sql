, ev AS (
  SELECT user_id AS asset_id, event_id, ts AS timestamp,
         CASE WHEN value > 100 THEN 100.0 ELSE value END AS soc
  FROM events WHERE user_id IS NOT NULL
),
prev AS (
  SELECT *, lag(timestamp) OVER w AS timestamp_before, lag(soc) OVER w AS soc_before_gap
  FROM ev WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, event_id)
)
SELECT asset_id, event_id, timestamp_before AT TIME ZONE 'UTC' AS timestamp_before,
       timestamp AT TIME ZONE 'UTC' AS timestamp_after,
       (epoch_us(timestamp) - epoch_us(timestamp_before)) / 3600000000.0 AS gap_hours,
       soc_before_gap, soc AS soc_after_gap, soc - soc_before_gap AS soc_drop
FROM prev WHERE (epoch_us(timestamp) - epoch_us(timestamp_before)) / 60000000.0 > 240
