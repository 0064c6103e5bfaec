, f AS (SELECT asset_id, avg(is_plugged_in::DOUBLE) AS plug_frequency FROM clean GROUP BY asset_id)
SELECT (row_number() OVER (ORDER BY plug_frequency DESC, asset_id))::INT AS rank, asset_id, plug_frequency
FROM f WHERE plug_frequency IS NOT NULL ORDER BY plug_frequency DESC, asset_id LIMIT 5
