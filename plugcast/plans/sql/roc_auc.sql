{outcomes}
, pairs AS (SELECT actual_plug AS y, plug_probability AS s FROM outcomes
            WHERE actual_plug IS NOT NULL AND plug_probability IS NOT NULL),
by_score AS (SELECT s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS q
             FROM pairs GROUP BY s),
ranked AS (SELECT p, q, coalesce(sum(q) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
           FROM by_score),
totals AS (SELECT coalesce(sum(p), 0) AS positives, coalesce(sum(q), 0) AS negatives,
                  sum(p * (below + q / 2.0)) AS area FROM ranked)
SELECT CASE WHEN positives * negatives > 0 THEN area / (positives * negatives) END AS auc,
       positives::BIGINT AS positives, negatives::BIGINT AS negatives
FROM totals
