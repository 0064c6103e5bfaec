SELECT is_plugged_in, count(soc) AS count, avg(soc) AS mean, stddev_samp(soc) AS std, min(soc) AS min,
       quantile_cont(soc, 0.25) AS q25, quantile_cont(soc, 0.5) AS q50, quantile_cont(soc, 0.75) AS q75,
       max(soc) AS max
FROM clean WHERE is_plugged_in IS NOT NULL GROUP BY is_plugged_in
