-- parse_and_index_languages: parsed posts with their language's number among the parsed languages.
SELECT line_id, delivery_file, arrived_at, partition_key, value, tweet, lang,
       (dense_rank() OVER (ORDER BY lang ASC NULLS LAST) - 1)::DOUBLE AS category_index
FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
