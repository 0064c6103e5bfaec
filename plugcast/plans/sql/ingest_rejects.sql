SELECT msg_seq, vehicle_id, timestamp_text, reason FROM classified WHERE reason IS NOT NULL
