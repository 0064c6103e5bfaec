SELECT count(DISTINCT asset_id) AS assets FROM clean
