-- dedupe_posts_by_id: one parsed post per id_str, the earliest arrival (then lowest line id), with copy counts;
-- posts without an id_str are kept as they are.
SELECT line_id, id_str, arrived_at, lang, tweet, n_copies FROM (
  SELECT line_id, id_str, arrived_at, lang, tweet,
         row_number() OVER (PARTITION BY id_str ORDER BY arrived_at, line_id) AS k,
         count(*) OVER (PARTITION BY id_str) AS n_copies
  FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es') AND id_str IS NOT NULL
) WHERE k = 1
UNION ALL
SELECT line_id, id_str, arrived_at, lang, tweet, 1::BIGINT AS n_copies
FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es') AND id_str IS NULL
