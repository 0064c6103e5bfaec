, f AS (SELECT asset_id, count(is_plugged_in) AS readings, avg(is_plugged_in::DOUBLE) AS plug_frequency
        FROM clean GROUP BY asset_id)
SELECT v.fleet, count(*) AS vehicles, sum(f.readings) AS readings, avg(f.plug_frequency) AS mean_plug_frequency
FROM f JOIN vehicles v ON v.vehicle_id = f.asset_id
WHERE f.plug_frequency IS NOT NULL GROUP BY v.fleet
