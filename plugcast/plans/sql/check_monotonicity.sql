, prev AS (
  SELECT asset_id, timestamp, lag(timestamp) OVER (PARTITION BY asset_id ORDER BY _seq) AS prev_ts FROM readings
)
SELECT DISTINCT asset_id FROM prev WHERE timestamp < prev_ts
