-- build_labeled_examples: text and label of English and Spanish posts with text.
SELECT line_id, tweet AS text, (CASE WHEN lang = 'en' THEN 0 ELSE 1 END)::INTEGER AS label
FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
