, known AS (SELECT asset_id, timestamp, is_plugged_in, soc FROM clean WHERE is_plugged_in IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN is_plugged_in = 1 AND lag(is_plugged_in) OVER w = 1
                  AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 14400000000 THEN 0 ELSE 1 END AS begins
  FROM known WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp)
),
plugged AS (
  SELECT * FROM (
    SELECT *, sum(begins) OVER (PARTITION BY asset_id ORDER BY timestamp) AS session FROM marked)
  WHERE is_plugged_in = 1
)
