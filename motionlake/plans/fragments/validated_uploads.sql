-- Every upload with its JSON value, if it is one, and the gateway's verdict.
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN doc::VARCHAR IN ('{}', '[]', 'null', 'false', '""')
            OR try_cast(doc::VARCHAR AS DOUBLE) = 0 THEN 'empty'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN NOT json_exists(doc, '$.payload')
            OR json_extract(doc, '$.payload')::VARCHAR IN ('{}', '""') THEN 'accepted'
        WHEN json_type(doc, '$.payload') <> 'ARRAY' THEN 'bad_payload'
        WHEN NOT list_has_all(['OBJECT'], json_type(doc, '$.payload[*]')) THEN 'bad_reading'
        ELSE 'accepted'
    END AS verdict,
    json_extract(doc, '$.payload[*]') AS readings
FROM (SELECT *, CASE WHEN json_valid(body) THEN json(body) END AS doc FROM device_uploads)
