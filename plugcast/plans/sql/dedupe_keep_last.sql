SELECT asset_id, timestamp, is_plugged_in, soc, _seq FROM clean
