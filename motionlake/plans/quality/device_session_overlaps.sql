WITH recording AS (
    SELECT device_id, session_id, date_trunc('second', make_timestamp(micros)) AS tick
    FROM {{windowed_archive}}
    WHERE device_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT sensor_time) > 1
)
SELECT device_id, count(*) AS n_seconds, count(*) FILTER (n > 1) AS n_overlapping,
    max(n) AS peak_sessions, n_overlapping >= 3 AS cloned
FROM (SELECT device_id, tick, count(*) AS n FROM recording GROUP BY ALL)
GROUP BY device_id
