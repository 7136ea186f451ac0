-- index_author_keys: every landed line's author key numbered over all keys (ascending, null last).
SELECT line_id, partition_key, (dense_rank() OVER (ORDER BY partition_key ASC NULLS LAST) - 1)::DOUBLE AS author_index
FROM extracted
