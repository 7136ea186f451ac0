-- index_all_languages: every language of posts with text, numbered in ascending order (null last), with counts.
SELECT lang AS label, (row_number() OVER (ORDER BY lang ASC NULLS LAST) - 1)::DOUBLE AS label_index, n_rows
FROM (SELECT lang, count(*) AS n_rows FROM extracted WHERE tweet IS NOT NULL GROUP BY lang)
