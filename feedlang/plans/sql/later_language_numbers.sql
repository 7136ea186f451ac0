-- reapply_saved_language_index: posts arriving from 2026-03-15 UTC numbered by the languages of earlier posts.
SELECT p.line_id, p.lang, v.category_index
FROM extracted p
JOIN (
  SELECT lang, (row_number() OVER (ORDER BY lang ASC NULLS LAST) - 1)::DOUBLE AS category_index
  FROM (SELECT DISTINCT lang FROM extracted
        WHERE tweet IS NOT NULL AND lang IN ('en', 'es') AND arrived_at < TIMESTAMPTZ '2026-03-15 00:00:00+00')
) v ON p.lang IS NOT DISTINCT FROM v.lang
WHERE p.tweet IS NOT NULL AND p.lang IN ('en', 'es') AND p.arrived_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
