SELECT record_offset, device_id, session_id, message_id, appended_at,
    len(readings)::INTEGER AS n_readings, count(*) OVER copies AS n_copies
FROM {{envelopes}}
WHERE readings IS NOT NULL
WINDOW copies AS (
    PARTITION BY device_id, session_id, message_id,
        CASE WHEN device_id || session_id || message_id IS NULL THEN record_offset END
)
QUALIFY record_offset = min(record_offset) OVER copies
