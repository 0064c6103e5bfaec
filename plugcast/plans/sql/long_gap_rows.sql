, diffs AS (
  SELECT asset_id, timestamp, is_plugged_in, soc, _seq,
         (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 60000000.0 AS time_diff_minutes
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT *, true AS gap_flag FROM diffs WHERE time_diff_minutes > 240
