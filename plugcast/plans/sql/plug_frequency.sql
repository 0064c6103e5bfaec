SELECT asset_id, count(is_plugged_in) AS readings, avg(is_plugged_in::DOUBLE) AS plug_frequency
FROM clean GROUP BY asset_id
