WITH failing AS (
    SELECT application_id,
        time_bucket(INTERVAL 10 SECOND, make_timestamp(epoch_us(requested_at))) AS startdate,
        count(status_code) AS answers, count(*) FILTER (status_code >= 400) AS errors
    FROM (SELECT DISTINCT ON (request_id) * FROM request_log WHERE requested_at IS NOT NULL)
    GROUP BY ALL
    HAVING errors > 0 AND 2 * errors >= answers
),
spaced AS (
    SELECT *, startdate - lag(startdate) OVER in_order AS spacing
    FROM failing
    WINDOW in_order AS (PARTITION BY application_id ORDER BY startdate)
)
SELECT application_id,
    min(startdate) AS burst_start, max(startdate) + INTERVAL 10 SECOND AS burst_end,
    sum(answers)::BIGINT AS n_answers, sum(errors)::BIGINT AS n_errors
FROM (
    SELECT *, count(*) FILTER (spacing > INTERVAL 70 SECOND) OVER in_order AS burst
    FROM spaced
    WINDOW in_order AS (PARTITION BY application_id ORDER BY startdate)
)
GROUP BY application_id, burst
HAVING n_errors >= 3
