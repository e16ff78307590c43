WITH readings AS (SELECT *, arrival - micros AS delay FROM {{arrivals}}),
sessions AS (
    SELECT session_id, count(*) AS n,
        list(delay ORDER BY delay)[(count(*) + 9) // 10] AS offset_us,
        list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_us
    FROM readings
    WHERE delay IS NOT NULL
    GROUP BY ALL
)
SELECT reading_id, session_id, sensor_time, offset_us,
    make_timestamp(micros + offset_us) AS corrected_timestamp
FROM readings JOIN sessions USING (session_id)
WHERE n >= 200 AND abs(offset_us) > 60000000 AND abs(median_us - offset_us) <= 2000000
