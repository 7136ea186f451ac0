-- link_reply_threads: each post's thread, walked from the roots down; posts never reached run into a circle.
, answers AS (
  SELECT rid, answers FROM (
    SELECT o.rid, CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS answers,
           row_number() OVER (PARTITION BY o.rid ORDER BY e.id DESC) AS k
    FROM objects o, json_each(o.value) e WHERE e.key = 'in_reply_to_status_id_str'
  ) WHERE k = 1
), posts AS (
  SELECT DISTINCT ON (id_str) id_str, answers
  FROM extracted LEFT JOIN answers USING (rid)
  WHERE id_str IS NOT NULL
  ORDER BY id_str, line_id
), threads AS (
  WITH RECURSIVE steps AS (
    SELECT id_str, coalesce(answers, id_str) AS root_id, CASE WHEN answers IS NULL THEN 0 ELSE 1 END AS depth
    FROM posts WHERE answers IS NULL OR answers NOT IN (SELECT id_str FROM posts)
    UNION ALL
    SELECT p.id_str, s.root_id, s.depth + 1 FROM posts p JOIN steps s ON p.answers = s.id_str
  ) SELECT * FROM steps
)
SELECT id_str, root_id, depth FROM posts LEFT JOIN threads USING (id_str)
