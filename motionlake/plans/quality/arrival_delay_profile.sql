WITH deliveries AS (
    SELECT device_id, arrival, max(micros) AS taken, arrival - max(micros) AS delay
    FROM {{arrivals}}
    WHERE device_id IS NOT NULL AND arrival IS NOT NULL
    GROUP BY device_id, session_id, message_id, arrival
)
SELECT device_id, count(*) AS n_deliveries,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_delay_us,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_us,
    max(delay) AS max_delay_us,
    count(*) FILTER (delay > 60000000) AS n_late,
    count(*) FILTER (newest_before > taken) AS n_out_of_order
FROM (
    SELECT *,
        max(taken) OVER (
            PARTITION BY device_id ORDER BY arrival
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM deliveries
)
GROUP BY device_id
