SELECT sensor_name, channel,
    CASE item_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_kind,
    count(*) AS n_values,
    count(DISTINCT device_id) AS n_devices,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    count(min_value) > 0 AS known
FROM {{upload_entries}} LEFT JOIN sensor_channels USING (sensor_name, channel)
GROUP BY ALL
