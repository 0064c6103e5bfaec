SELECT asset_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM clean GROUP BY asset_id
