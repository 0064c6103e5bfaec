, d AS (
  SELECT asset_id, timestamp, is_plugged_in, soc - lag(soc) OVER w AS soc_delta
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT *, coalesce(is_plugged_in = 1 AND soc_delta > 0, false) AS is_charging FROM d
