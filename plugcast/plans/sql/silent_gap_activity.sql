{registered_gaps}
{charger_intervals}
SELECT _seq, asset_id, before AS timestamp_before, after AS timestamp_after,
       count(interval_start) AS charger_intervals, coalesce(sum(plugged), 0)::BIGINT AS plugged_intervals,
       last(c.soc ORDER BY interval_start) FILTER (c.soc IS NOT NULL)
       - first(c.soc ORDER BY interval_start) FILTER (c.soc IS NOT NULL) AS charger_soc_change
FROM gaps g LEFT JOIN charged c ON c.vehicle_id = g.asset_id AND interval_start >= before
  AND interval_start + INTERVAL 15 MINUTE <= after
GROUP BY _seq, asset_id, before, after
