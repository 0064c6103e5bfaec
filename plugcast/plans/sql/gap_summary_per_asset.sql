, prev AS (
  SELECT asset_id, timestamp, soc, lag(timestamp) OVER w AS pt, lag(soc) OVER w AS ps
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
),
ev AS (
  SELECT asset_id, (epoch_us(timestamp) - epoch_us(pt)) / 3600000000.0 AS gap_hours, soc - ps AS soc_drop
  FROM prev WHERE (epoch_us(timestamp) - epoch_us(pt)) / 60000000.0 > 240
),
assets AS (SELECT DISTINCT asset_id FROM clean)
SELECT a.asset_id, count(ev.asset_id) AS gaps, coalesce(sum(gap_hours), 0.0) AS total_gap_hours,
       max(gap_hours) AS max_gap_hours, avg(soc_drop) AS mean_soc_drop
FROM assets a LEFT JOIN ev ON ev.asset_id = a.asset_id GROUP BY a.asset_id
