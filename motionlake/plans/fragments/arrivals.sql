-- The timed readings with their arrival in epoch microseconds, where its text is valid.
SELECT *,
    CASE WHEN regexp_full_match(
        recording_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
    ) THEN epoch_us(try_cast(recording_timestamp AS TIMESTAMP)) END AS arrival
FROM {{timed_readings}}
