, valid AS (SELECT asset_id, timestamp, CASE WHEN soc BETWEEN 5 AND 100 THEN soc END AS soc FROM clean)
SELECT asset_id, timestamp, count(soc) OVER w AS readings, min(soc) OVER w AS soc_min, max(soc) OVER w AS soc_max,
       max(soc) OVER w - min(soc) OVER w AS soc_swing
FROM valid WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
