SELECT record_offset, try(decode(record_value)) AS record_text FROM topic_records
