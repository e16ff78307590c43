WITH both_sides AS (
    SELECT * EXCLUDE (batch_id) REPLACE (
        make_timestamp(epoch_us(startdate)) AS startdate,
        make_timestamp(epoch_us(enddate)) AS enddate
    ), 'kept' AS side
    FROM {{current_metrics}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (n_readings), 'inserted' AS side FROM {{archive_means}}
)
SELECT * EXCLUDE (side),
    CASE WHEN count(*) OVER same_key = 2 THEN 'updated' ELSE side END AS action
FROM both_sides
WINDOW same_key AS (PARTITION BY startdate, sensor_name)
QUALIFY side = min(side) OVER same_key
