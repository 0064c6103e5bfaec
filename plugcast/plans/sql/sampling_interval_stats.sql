, iv AS (
  SELECT asset_id, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 60000000.0 AS v
  FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT asset_id, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM iv GROUP BY asset_id
