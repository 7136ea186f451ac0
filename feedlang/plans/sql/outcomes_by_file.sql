-- extraction_outcomes_by_file: per delivery file, lines, records, lines with text or language, kept lines.
SELECT delivery_file,
       count(*) AS n_lines,
       count(*) FILTER (WHERE is_record) AS n_records,
       count(*) FILTER (WHERE tweet IS NOT NULL) AS n_text,
       count(*) FILTER (WHERE lang IS NOT NULL) AS n_lang,
       count(*) FILTER (WHERE tweet IS NOT NULL AND lang IN ('en', 'es')) AS n_kept
FROM extracted GROUP BY delivery_file
