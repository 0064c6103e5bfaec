, top AS (SELECT asset_id FROM clean GROUP BY asset_id ORDER BY count(*) DESC, asset_id LIMIT 1)
SELECT asset_id, timestamp, soc, _seq FROM clean WHERE asset_id = (SELECT asset_id FROM top)
