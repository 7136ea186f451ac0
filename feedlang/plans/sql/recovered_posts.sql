-- recover_embedded_posts: posts found only inside retweets and quotes, neither parsed nor deleted.
, outer_objects AS (
  SELECT rid, key, post FROM (
    SELECT o.rid, e.key, e.value AS post, row_number() OVER (PARTITION BY o.rid, e.key ORDER BY e.id DESC) AS k
    FROM objects o, json_each(o.value) e WHERE e.key IN ('retweeted_status', 'quoted_status', 'delete')
  ) WHERE k = 1
), embedded AS (
  SELECT rid, 0 AS place, post FROM outer_objects WHERE key = 'retweeted_status'
  UNION ALL SELECT rid, 1, post FROM outer_objects WHERE key = 'quoted_status'
  UNION ALL SELECT rid, 2, post -> '$.quoted_status' FROM outer_objects WHERE key = 'retweeted_status'
), copies AS (
  SELECT post ->> '$.id_str' AS id_str, line_id, place, post ->> '$.text' AS tweet, post ->> '$.lang' AS lang
  FROM embedded JOIN extracted USING (rid)
  WHERE json_type(post, '$.id_str') = 'VARCHAR' AND json_type(post, '$.text') = 'VARCHAR'
    AND json_type(post, '$.lang') = 'VARCHAR' AND post ->> '$.lang' IN ('en', 'es')
), known AS (
  SELECT id_str FROM extracted WHERE tweet IS NOT NULL AND extracted.lang IN ('en', 'es') AND id_str IS NOT NULL
  UNION ALL
  SELECT post ->> '$.status.id_str' FROM outer_objects
  WHERE key = 'delete' AND json_type(post, '$.status.id_str') = 'VARCHAR'
)
SELECT DISTINCT ON (id_str) id_str, line_id, tweet, lang
FROM copies WHERE id_str NOT IN (SELECT id_str FROM known)
ORDER BY id_str, line_id, place
