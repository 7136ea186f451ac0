-- uses: token_buckets
-- tfidf_vectors: each non-empty bucket count of a labelled post times that bucket's IDF weight.
SELECT c.line_id, c.bucket, c.tf * ln((n.num_docs + 1) / (d.doc_freq + 1)) AS tfidf
FROM (
  SELECT rid, line_id, bucket, count(*)::DOUBLE AS tf
  FROM (SELECT rid, line_id, (((h % 20) + 20) % 20)::INTEGER AS bucket FROM tok JOIN term USING (w))
  GROUP BY rid, line_id, bucket
) c
JOIN (
  SELECT bucket, count(DISTINCT rid) AS doc_freq
  FROM (SELECT rid, (((h % 20) + 20) % 20)::INTEGER AS bucket FROM tok JOIN term USING (w)) GROUP BY bucket
) d USING (bucket)
CROSS JOIN (SELECT count(*) AS num_docs FROM labelled) n
