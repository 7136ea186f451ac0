-- uses: token_buckets
-- hash_bucket_collisions: distinct tokens and token occurrences per bucket of 20.
SELECT (((t.h % 20) + 20) % 20)::INTEGER AS bucket, count(*) AS n_distinct_tokens, sum(o.n)::BIGINT AS n_occurrences
FROM term t JOIN (SELECT w, count(*) AS n FROM tok GROUP BY w) o USING (w)
GROUP BY ALL
