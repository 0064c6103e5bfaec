, d AS (
  SELECT asset_id, timestamp, soc, soc - lag(soc) OVER w AS soc_delta
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT asset_id, timestamp, round_even(soc, 2) AS soc_rounded, round_even(soc_delta, 3) AS soc_delta_rounded FROM d
