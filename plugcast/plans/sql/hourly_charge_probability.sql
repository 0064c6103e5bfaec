, d AS (
  SELECT timestamp, is_plugged_in, soc - lag(soc) OVER w AS soc_delta
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT hour(timestamp)::INT AS hour,
       avg(CASE WHEN coalesce(is_plugged_in = 1 AND soc_delta > 0, false) THEN 1.0 ELSE 0.0 END) AS charge_probability
FROM d GROUP BY 1
