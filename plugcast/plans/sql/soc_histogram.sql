, vals AS (SELECT soc AS v FROM clean WHERE soc IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
binned AS (SELECT least(greatest(floor((v - lo) / ((hi - lo) / 50.0))::INT + 1, 1), 50) AS bin FROM vals, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT range::INT AS bin FROM range(1, 51))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 50.0) AS lower, lo + g.bin * ((hi - lo) / 50.0) AS upper,
       coalesce(c.n, 0) AS count
FROM grid g CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin WHERE b.lo IS NOT NULL
