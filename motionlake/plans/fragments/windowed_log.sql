-- The timed readings of the message log with their 10-second window.
SELECT *,
    make_timestamp((sensor_time - (sensor_time % 10000000000 + 10000000000) % 10000000000) // 1000)
        AS startdate,
    startdate + INTERVAL 10 SECOND AS enddate,
    make_timestamp(epoch_us(appended_at)) AS appended_utc
FROM {{log_readings}}
WHERE sensor_time IS NOT NULL
