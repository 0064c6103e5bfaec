{outcomes}
, cells AS (SELECT a, p FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p)),
obs AS (
  SELECT actual_plug AS a, CASE WHEN plug_probability > 0.5 THEN 1 ELSE 0 END AS p
  FROM outcomes WHERE actual_plug IS NOT NULL AND plug_probability IS NOT NULL
)
SELECT c.a AS actual, c.p AS predicted, count(o.a) AS count
FROM cells c LEFT JOIN obs o ON o.a = c.a AND o.p = c.p GROUP BY c.a, c.p
