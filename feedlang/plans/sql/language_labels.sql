-- encode_language_label: 0 for en, 1 for es, -1 otherwise.
SELECT line_id, lang, (CASE WHEN lang = 'en' THEN 0 WHEN lang = 'es' THEN 1 ELSE -1 END)::INTEGER AS label
FROM extracted
