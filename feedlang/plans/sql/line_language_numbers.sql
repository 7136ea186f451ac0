-- apply_category_index: every landed line's language numbered over all lines' languages (ascending, null last).
SELECT line_id, lang, (dense_rank() OVER (ORDER BY lang ASC NULLS LAST) - 1)::DOUBLE AS lang_index
FROM extracted
