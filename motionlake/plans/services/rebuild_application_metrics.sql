WITH windows AS (
    SELECT application_id,
        time_bucket(INTERVAL 10 SECOND, make_timestamp(epoch_us(requested_at))) AS startdate,
        count(*) FILTER (status_code >= 400) AS n_errors,
        nullif(count(status_code), 0) AS n_answered,
        sum(latency_ms) FILTER (latency_ms >= 0) AS total_latency,
        nullif(count(*) FILTER (latency_ms >= 0), 0) AS n_timed,
        count(*) FILTER (http_method = 'GET')::INTEGER AS get_requests,
        count(*) FILTER (http_method = 'POST')::INTEGER AS post_requests,
        count(*) FILTER (http_method = 'PUT')::INTEGER AS put_requests,
        count(*) FILTER (http_method = 'DELETE')::INTEGER AS delete_requests
    FROM (SELECT DISTINCT ON (request_id) * FROM request_log WHERE requested_at IS NOT NULL)
    GROUP BY ALL
)
SELECT application_id, startdate, startdate + INTERVAL 10 SECOND AS enddate,
    ((n_errors * 100000 // n_answered + 5) // 10 * 0.01)::DECIMAL(5, 2) AS error_rate,
    try_cast((total_latency * 1000 // n_timed + 5) // 10 * 0.01 AS DECIMAL(10, 2))
        AS average_latency,
    get_requests, post_requests, put_requests, delete_requests
FROM windows
