-- stream_index_languages: each parsed post's language number, learned over all parsed posts.
SELECT line_id, lang, (dense_rank() OVER (ORDER BY lang ASC NULLS LAST) - 1)::DOUBLE AS category_index
FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
