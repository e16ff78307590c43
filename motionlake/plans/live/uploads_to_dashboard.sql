WITH points AS (
    SELECT sensor_name, series, startdate, avg(value) AS value FROM {{upload_points}} GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY sensor_name ORDER BY startdate DESC)::INTEGER AS position
FROM points
QUALIFY position <= 10
