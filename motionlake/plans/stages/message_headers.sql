SELECT upload_id, doc ->> '$.messageId' AS message_id, doc ->> '$.sessionId' AS session_id,
    doc ->> '$.deviceId' AS device_id, len(readings)::INTEGER AS n_readings
FROM {{validated_uploads}}
WHERE verdict = 'accepted'
