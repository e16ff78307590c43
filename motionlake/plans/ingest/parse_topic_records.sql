SELECT record_offset, doc IS NOT NULL AS readable,
    message_id, session_id, device_id, recording_timestamp, len(readings)::INTEGER AS n_readings
FROM {{envelopes}}
