-- Features of each logged forecast as known at its scoring, and how many SOC values differ by now.
, scored AS (SELECT DISTINCT run_id, asset_id, timestamp, scored_at FROM forecast_log),
looks AS (SELECT *, unnest([true, false]) AS then_known FROM scored),
versions AS (
  SELECT s.*, r.timestamp AS t, arg_max({'soc': r.soc}, r._seq).soc AS value
  FROM looks s JOIN readings r
    ON r.asset_id = s.asset_id AND r.timestamp <= s.timestamp AND (r.received_at <= s.scored_at OR NOT then_known)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER w AS k, max(t) OVER (PARTITION BY run_id, asset_id, timestamp, then_known) AS newest
  FROM versions WINDOW w AS (PARTITION BY run_id, asset_id, timestamp, then_known ORDER BY t DESC)
),
wide AS (
  SELECT run_id, asset_id, timestamp, then_known, max(t) FILTER (k = 2) AS t1,
         max(value) FILTER (k = 1) AS v0, max(value) FILTER (k = 2) AS v1,
         max(value) FILTER (k = 3) AS v2, max(value) FILTER (k = 4) AS v3
  FROM ranked WHERE newest = timestamp AND k <= 4 GROUP BY ALL
)
SELECT s.run_id, s.asset_id, s.timestamp, a.v0 AS soc,
       CASE WHEN epoch_us(s.timestamp) - epoch_us(a.t1) <= 14400000000 THEN a.v0 - a.v1 END AS soc_delta,
       a.v1 AS soc_lag_1, a.v2 AS soc_lag_2, a.v3 AS soc_lag_3,
       (a.v0 IS DISTINCT FROM b.v0)::INT + (a.v1 IS DISTINCT FROM b.v1)::INT
         + (a.v2 IS DISTINCT FROM b.v2)::INT + (a.v3 IS DISTINCT FROM b.v3)::INT AS changed
FROM scored s
LEFT JOIN wide a ON a.then_known AND (a.run_id, a.asset_id, a.timestamp) = (s.run_id, s.asset_id, s.timestamp)
LEFT JOIN wide b ON NOT b.then_known AND (b.run_id, b.asset_id, b.timestamp) = (s.run_id, s.asset_id, s.timestamp)
