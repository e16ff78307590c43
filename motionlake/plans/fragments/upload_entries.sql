-- Every entry of every uploaded reading's values.
SELECT * EXCLUDE (entry), entry.key AS channel, entry.value AS item,
    coalesce(json_type(entry.value), 'NULL') AS item_type,
    CASE WHEN json_type(reading, '$.name') = 'VARCHAR' THEN reading ->> '$.name' END AS sensor_name
FROM (
    SELECT *, unnest(map_entries(json_extract(reading, '$.values')::MAP(VARCHAR, JSON))) AS entry
    FROM {{upload_readings}}
    WHERE json_type(reading, '$.values') = 'OBJECT'
)
