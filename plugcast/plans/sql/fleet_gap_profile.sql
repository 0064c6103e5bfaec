{registered_gaps}
, fleets AS (SELECT fleet, count(*) AS vehicles FROM vehicles GROUP BY fleet)
SELECT f.fleet, f.vehicles, count(g._seq) AS gaps, coalesce(sum(hours), 0.0) AS silent_hours,
       sum(soc_before - soc_after) FILTER (soc_before BETWEEN 5 AND 100 AND soc_after BETWEEN 5 AND 100)
       / sum(hours) FILTER (soc_before BETWEEN 5 AND 100 AND soc_after BETWEEN 5 AND 100) AS soc_lost_per_silent_hour
FROM fleets f LEFT JOIN gaps g ON g.fleet = f.fleet GROUP BY f.fleet, f.vehicles
