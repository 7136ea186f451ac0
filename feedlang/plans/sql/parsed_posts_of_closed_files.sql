-- resume_parse_by_file: parsed posts of the delivery files whose latest listing is closed.
SELECT line_id, delivery_file, arrived_at, partition_key, value, tweet, lang
FROM extracted
WHERE tweet IS NOT NULL AND lang IN ('en', 'es') AND delivery_file IN (
  SELECT delivery_file FROM (
    SELECT delivery_file, status, row_number() OVER (PARTITION BY delivery_file ORDER BY listed_at DESC) AS rn
    FROM feed_files
  ) WHERE rn = 1 AND status = 'closed'
)
