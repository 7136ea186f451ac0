-- apply_deletion_notices: parsed posts whose id_str no deletion notice (delete.status.id_str) names.
, notices AS (
  SELECT notice ->> '$.status.id_str' AS id_str FROM (
    SELECT e.value AS notice, row_number() OVER (PARTITION BY o.rid ORDER BY e.id DESC) AS k
    FROM objects o, json_each(o.value) e WHERE e.key = 'delete'
  ) WHERE k = 1 AND json_type(notice, '$.status.id_str') = 'VARCHAR'
)
SELECT line_id, delivery_file, arrived_at, partition_key, value, tweet, lang
FROM extracted
WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
  AND (id_str IS NULL OR id_str NOT IN (SELECT id_str FROM notices))
