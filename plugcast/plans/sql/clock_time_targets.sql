, t AS (
  SELECT a.asset_id, a.timestamp,
         (SELECT min(b.timestamp) FROM clean b WHERE b.asset_id = a.asset_id
            AND b.timestamp >= a.timestamp + INTERVAL 15 MINUTE
            AND b.timestamp <= a.timestamp + INTERVAL 20 MINUTE) AS target_timestamp
  FROM clean a
)
SELECT t.asset_id, t.timestamp, t.target_timestamp, b.is_plugged_in AS plug_future, b.soc AS soc_future,
       100.0 - b.soc AS energy_to_full_future
FROM t LEFT JOIN clean b ON b.asset_id = t.asset_id AND b.timestamp = t.target_timestamp
