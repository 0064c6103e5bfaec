SELECT asset_id, timestamp, is_plugged_in, soc, _seq FROM readings ORDER BY asset_id, timestamp, _seq LIMIT 10
