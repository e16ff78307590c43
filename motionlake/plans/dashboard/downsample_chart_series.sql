SELECT *, count(*) OVER bucket AS n_points
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(startdate))) AS bucket_start
    FROM {{series_points}}
    WHERE isfinite(value)
)
WINDOW bucket AS (PARTITION BY sensor_name, series, bucket_start)
QUALIFY 1 IN (
    row_number() OVER (bucket ORDER BY startdate),
    row_number() OVER (bucket ORDER BY startdate DESC),
    row_number() OVER (bucket ORDER BY value, startdate),
    row_number() OVER (bucket ORDER BY value DESC, startdate)
)
