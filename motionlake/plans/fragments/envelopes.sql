-- Every log record with its JSON object, if it is one, and that object's readings.
SELECT record_offset, appended_at, doc,
    doc ->> '$.messageId' AS message_id,
    doc ->> '$.sessionId' AS session_id,
    doc ->> '$.deviceId' AS device_id,
    doc ->> '$.timestamp' AS recording_timestamp,
    CASE
        WHEN json_type(doc, '$.sensors') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(doc, '$.sensors[*]'))
        THEN json_extract(doc, '$.sensors[*]')
    END AS readings
FROM (
    SELECT *,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN json(text) END AS doc
    FROM (SELECT *, try(decode(record_value)) AS text FROM topic_records)
)
