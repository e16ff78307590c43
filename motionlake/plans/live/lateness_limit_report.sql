WITH windows AS (
    SELECT limit_seconds,
        count(*) FILTER (appended_utc > enddate + to_seconds(limit_seconds)) AS late,
        count(*) FILTER (appended_utc < startdate - to_seconds(limit_seconds)) AS future,
        count(*) - late - future AS admitted
    FROM (SELECT *, unnest([10, 60, 600, 3600, 86400]) AS limit_seconds FROM {{windowed_log}})
    GROUP BY limit_seconds, startdate, sensor_name
)
SELECT limit_seconds,
    sum(admitted)::BIGINT AS n_admitted,
    sum(late)::BIGINT AS n_late,
    sum(future)::BIGINT AS n_future,
    count(*) AS n_windows,
    count(*) FILTER (admitted > 0 AND late + future > 0) AS n_windows_changed,
    count(*) FILTER (admitted = 0) AS n_windows_lost
FROM windows
GROUP BY limit_seconds
