-- The readings of the message log, flat and typed.
SELECT * EXCLUDE (reading, channels, floats),
    reading ->> '$.name' AS sensor_name,
    CASE WHEN json_type(reading, '$.time') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(reading ->> '$.time' AS BIGINT) END AS sensor_time,
    floats[1] AS x_value, floats[2] AS y_value, floats[3] AS z_value,
    floats[4] AS yaw, floats[5] AS pitch, floats[6] AS roll,
    floats[7] AS qw, floats[8] AS qx, floats[9] AS qy, floats[10] AS qz,
    CASE WHEN json_type(reading, '$.accuracy') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (reading ->> '$.accuracy')::FLOAT END AS sensor_accuracy
FROM (
    SELECT *,
        CASE WHEN list_has_all(
            ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(reading, '$.values.*')
        ) THEN json_extract(reading, '$.values') END AS channels,
        [
            coalesce(try_cast(number AS FLOAT), (number * 'inf'::DOUBLE)::FLOAT)
            FOR number IN json_extract_string(channels, [
                '$.x', '$.y', '$.z', '$.yaw', '$.pitch', '$.roll', '$.qw', '$.qx', '$.qy', '$.qz'
            ])::DOUBLE[]
        ] AS floats
    FROM (
        SELECT * EXCLUDE (doc, readings),
            (generate_subscripts(readings, 1) - 1)::INTEGER AS position, unnest(readings) AS reading
        FROM {{envelopes}}
    )
)
