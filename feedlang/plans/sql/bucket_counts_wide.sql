-- uses: token_buckets
-- hash_term_counts_wide: the same with 262,144 buckets.
SELECT line_id, bucket, count(*)::DOUBLE AS tf
FROM (SELECT rid, line_id, (((h % 262144) + 262144) % 262144)::INTEGER AS bucket FROM tok JOIN term USING (w))
GROUP BY rid, line_id, bucket
