, prev AS (
  SELECT asset_id, _seq, timestamp, soc,
         lag(timestamp) OVER w AS timestamp_before, lag(soc) OVER w AS soc_before_gap
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT asset_id, _seq, timestamp_before, timestamp AS timestamp_after,
       (epoch_us(timestamp) - epoch_us(timestamp_before)) / 60000000.0 / 60.0 AS gap_hours,
       soc_before_gap, soc AS soc_after_gap, soc - soc_before_gap AS soc_drop
FROM prev
WHERE (epoch_us(timestamp) - epoch_us(timestamp_before)) / 60000000.0 > 240
