, diffs AS (
  SELECT asset_id, timestamp, _seq,
         (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 60000000.0 AS time_diff_minutes
  FROM readings WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT *, coalesce(time_diff_minutes >= 240, false) AS gap_flag_inclusive FROM diffs
