SELECT hour(timestamp)::INT AS hour, count(*) AS readings, avg(is_plugged_in::DOUBLE) AS plug_probability
FROM clean GROUP BY 1
