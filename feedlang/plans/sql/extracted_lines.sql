-- Every landed line with its top-level string fields text (as tweet), lang, timestamp_ms, id_str, created_at
-- and source under the record rule, over the relation landed (line_id, delivery_file, arrived_at,
-- partition_key, value)
-- (exactly one JSON object; last value of a repeated key; non-strings are null), in DuckDB SQL.
numbered AS (
  SELECT row_number() OVER () AS rid, * FROM landed
), objects AS (
  SELECT rid, value FROM numbered
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), members AS (
  SELECT o.rid, e.key,
         CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS v,
         row_number() OVER (PARTITION BY o.rid, e.key ORDER BY e.id DESC) AS k
  FROM objects o, json_each(o.value) e
  WHERE e.key IN ('text', 'lang', 'timestamp_ms', 'id_str', 'created_at', 'source')
), fields AS (
  SELECT rid,
         max(v) FILTER (WHERE key = 'text') AS tweet,
         max(v) FILTER (WHERE key = 'lang') AS lang,
         max(v) FILTER (WHERE key = 'timestamp_ms') AS timestamp_ms,
         max(v) FILTER (WHERE key = 'id_str') AS id_str,
         max(v) FILTER (WHERE key = 'created_at') AS created_at,
         max(v) FILTER (WHERE key = 'source') AS source
  FROM members WHERE k = 1 GROUP BY rid
), extracted AS (
  SELECT n.rid, n.line_id, n.delivery_file, n.arrived_at, n.partition_key, n.value,
         o.rid IS NOT NULL AS is_record, f.tweet, f.lang, f.timestamp_ms,
         f.id_str, f.created_at, f.source
  FROM numbered n
  LEFT JOIN objects o ON o.rid = n.rid
  LEFT JOIN fields f ON f.rid = n.rid
)
