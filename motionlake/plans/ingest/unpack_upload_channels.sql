SELECT upload_id, position, channel, sensor_name,
    CASE WHEN json_type(reading, '$.time') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(reading ->> '$.time' AS BIGINT) END AS sensor_time,
    CASE WHEN json_type(reading, '$.accuracy') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (reading ->> '$.accuracy')::DOUBLE END AS sensor_accuracy,
    item::DOUBLE AS value
FROM {{upload_entries}}
WHERE item_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
