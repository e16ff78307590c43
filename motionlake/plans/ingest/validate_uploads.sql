SELECT upload_id, verdict,
    CASE WHEN verdict = 'accepted' THEN 200 WHEN verdict IN ('malformed', 'empty') THEN 400 ELSE 500
    END AS status_code,
    CASE WHEN verdict = 'accepted' THEN len(readings)::INTEGER END AS n_readings
FROM {{validated_uploads}}
