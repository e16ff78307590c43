WITH seconds AS (
    SELECT session_id, date_trunc('second', make_timestamp(micros)) AS tick, count(*) AS n,
        sum(x * x + y * y + z * z) AS energy,
        if(energy / n > 0.1, 'moving', 'resting') AS state
    FROM {{acceleration}}
    GROUP BY session_id, tick
)
SELECT session_id, min(tick) AS bout_start, max(tick) + INTERVAL 1 SECOND AS bout_end, state,
    sum(n)::BIGINT AS n_samples, sqrt(sum(energy) / sum(n)) AS rms_acceleration
FROM (
    SELECT *, epoch(tick) - row_number() OVER (PARTITION BY session_id, state ORDER BY tick) AS bout
    FROM seconds
)
GROUP BY session_id, state, bout
