, valid AS (
  SELECT asset_id, timestamp, epoch_us(timestamp) AS t, is_plugged_in AS plug,
         CASE WHEN soc BETWEEN 5 AND 100 THEN soc END AS soc FROM clean
),
slots AS (
  SELECT DISTINCT asset_id, unnest([t // 900000000 + i FOR i IN range(0, 17)]) * 900000000 AS slot FROM valid
),
enclosed AS (
  SELECT s.asset_id, s.slot, b.t AS b, b.plug, b.soc AS soc_b, a.t AS a, a.soc AS soc_a
  FROM (SELECT s.*, b.* EXCLUDE (asset_id) FROM slots s ASOF JOIN valid b ON s.asset_id = b.asset_id AND s.slot >= b.t) b
  JOIN slots s ON s.asset_id = b.asset_id AND s.slot = b.slot
  ASOF JOIN valid a ON s.asset_id = a.asset_id AND s.slot <= a.t
)
SELECT asset_id, to_timestamp(slot / 1000000) AS slot, plug AS is_plugged_in,
       CASE WHEN a = b THEN soc_a ELSE soc_b + (soc_a - soc_b) * (slot - b) / (a - b) END AS soc
FROM enclosed WHERE a - b <= 14400000000
