SELECT record_offset, appended_at, record_value FROM topic_records
