SELECT *, count(DISTINCT batch_id) OVER revisions AS n_revisions, count(*) OVER revisions AS n_rows
FROM sensor_metrics
WINDOW revisions AS (PARTITION BY startdate, sensor_name)
QUALIFY row_number() OVER (PARTITION BY startdate, sensor_name ORDER BY batch_id DESC) = 1
