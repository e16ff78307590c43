SELECT upload_id, received_at, body, verdict,
    CASE WHEN verdict IN ('malformed', 'empty') THEN 400 ELSE 500 END AS status_code
FROM {{validated_uploads}}
WHERE verdict <> 'accepted'
