, f AS (SELECT asset_id, avg(is_plugged_in::DOUBLE) AS v FROM clean GROUP BY asset_id)
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM f
