SELECT application_id, date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    count(*) AS n_requests,
    list(latency_ms ORDER BY latency_ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(latency_ms ORDER BY latency_ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
    list(latency_ms ORDER BY latency_ms)[(count(*) * 99 + 99) // 100] AS p99_ms
FROM (SELECT DISTINCT ON (request_id) * FROM request_log)
WHERE requested_at IS NOT NULL AND latency_ms >= 0
GROUP BY ALL
