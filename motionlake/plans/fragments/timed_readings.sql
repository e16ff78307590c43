-- The timed readings of the archive, each once.
SELECT DISTINCT ON (reading_id) * FROM {{windowed_archive}}
