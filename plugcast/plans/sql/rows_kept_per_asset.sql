{prepared:4}
, total AS (SELECT asset_id, count(*) AS readings FROM readings GROUP BY asset_id),
kept AS (SELECT asset_id, count(*) AS kept FROM prepared GROUP BY asset_id)
SELECT t.asset_id, t.readings, coalesce(k.kept, 0) AS kept, t.readings - coalesce(k.kept, 0) AS dropped
FROM total t LEFT JOIN kept k USING (asset_id)
