-- The readings of the accepted uploads, still as JSON.
SELECT upload_id, received_at, doc ->> '$.deviceId' AS device_id,
    (generate_subscripts(readings, 1) - 1)::INTEGER AS position, unnest(readings) AS reading
FROM {{validated_uploads}}
WHERE verdict = 'accepted'
