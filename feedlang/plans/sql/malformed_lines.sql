-- malformed_line_quarantine: lines that are not exactly one JSON object.
SELECT line_id, delivery_file, value FROM extracted WHERE NOT is_record
