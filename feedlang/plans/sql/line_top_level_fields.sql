-- extract_top_level_fields: six top-level string fields of every landed line.
SELECT line_id, id_str, created_at, timestamp_ms, source, lang, tweet AS text FROM extracted
