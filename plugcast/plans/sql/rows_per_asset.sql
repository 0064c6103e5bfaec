SELECT asset_id, count(*) AS readings FROM clean GROUP BY asset_id ORDER BY readings DESC, asset_id
