SELECT _seq, asset_id, soc,
       CASE WHEN soc < 5 THEN 5.0 WHEN soc > 100 THEN 100.0 ELSE soc END AS soc_clipped
FROM readings
