WITH fates AS (
    SELECT record_offset,
        count(*) AS n,
        count(*) FILTER (sensor_time IS NULL) AS untimed,
        count(coalesce(x_value, y_value, z_value, yaw, pitch, roll, qw, qx, qy, qz))
            FILTER (sensor_time IS NOT NULL) AS averaged
    FROM {{log_readings}}
    GROUP BY ALL
),
records AS (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'unreadable'
            WHEN len(readings) > 0 THEN 'with_readings'
            WHEN json_type(doc, '$.payload') = 'ARRAY' THEN 'forwarded'
            ELSE 'empty'
        END AS fate
    FROM {{envelopes}}
)
SELECT date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour_start,
    count(*) AS n_records,
    count(*) FILTER (fate = 'unreadable') AS n_unreadable,
    count(*) FILTER (fate = 'with_readings') AS n_with_readings,
    count(*) FILTER (fate = 'forwarded') AS n_forwarded,
    count(*) FILTER (fate = 'empty') AS n_empty,
    coalesce(sum(n), 0)::BIGINT AS n_readings,
    coalesce(sum(untimed), 0)::BIGINT AS n_untimed,
    coalesce(sum(n - untimed - averaged), 0)::BIGINT AS n_valueless,
    coalesce(sum(averaged), 0)::BIGINT AS n_averaged
FROM records LEFT JOIN fates USING (record_offset)
GROUP BY ALL
