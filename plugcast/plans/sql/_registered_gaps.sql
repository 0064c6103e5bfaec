, before AS (
  SELECT asset_id, _seq, timestamp AS after, soc AS soc_after, lag(timestamp) OVER w AS before, lag(soc) OVER w AS soc_before
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp)
),
gaps AS (
  SELECT b.*, fleet, (epoch_us(after) - epoch_us(before)) / 3600000000.0 AS hours
  FROM before b JOIN vehicles v ON vehicle_id = b.asset_id
  WHERE epoch_us(after) - epoch_us(before) > 14400000000 AND before >= registered_at
)
