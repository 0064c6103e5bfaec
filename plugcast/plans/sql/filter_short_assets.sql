SELECT asset_id, timestamp, is_plugged_in, soc, _seq FROM (
  SELECT *, count(*) OVER (PARTITION BY asset_id) AS n FROM readings) WHERE n >= 65
