-- parse_tweets: every input column plus tweet and lang, for English and Spanish posts with text.
SELECT line_id, delivery_file, arrived_at, partition_key, value, tweet, lang
FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
