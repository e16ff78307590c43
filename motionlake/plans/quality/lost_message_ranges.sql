SELECT session_id,
    lag(number, 1, -1) OVER (PARTITION BY session_id ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing,
    number - first_missing AS n_missing
FROM (
    SELECT DISTINCT session_id, message_id::BIGINT AS number
    FROM sensor_readings
    WHERE session_id IS NOT NULL AND regexp_full_match(message_id, '[0-9]{1,18}')
)
QUALIFY n_missing > 0
