-- uses: token_buckets
-- hash_term_counts: per labelled post and non-empty bucket of 20, the number of its tokens there.
SELECT line_id, bucket, count(*)::DOUBLE AS tf
FROM (SELECT rid, line_id, (((h % 20) + 20) % 20)::INTEGER AS bucket FROM tok JOIN term USING (w))
GROUP BY rid, line_id, bucket
