SELECT upload_id,
    CASE json_type(doc)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_kind,
    CASE WHEN json_type(doc, '$.payload') = 'ARRAY' THEN len(readings)::INTEGER END AS n_payload,
    body AS message
FROM {{validated_uploads}}
WHERE doc IS NOT NULL
