-- fit_category_index: each language of the parsed posts numbered by ascending order (null last), from 0.
SELECT lang AS label, (row_number() OVER (ORDER BY lang ASC NULLS LAST) - 1)::DOUBLE AS label_index
FROM (SELECT DISTINCT lang FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es'))
