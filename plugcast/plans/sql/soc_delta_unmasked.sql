SELECT asset_id, timestamp, _seq, soc, soc - lag(soc) OVER w AS soc_delta
FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
