-- uses: token_buckets
-- fit_idf_weights: for each of 20 buckets, posts holding a token in it and ln((N + 1) / (df + 1)).
SELECT b.range::INTEGER AS bucket, coalesce(d.doc_freq, 0) AS doc_freq,
       ln((n.num_docs + 1) / (coalesce(d.doc_freq, 0) + 1)) AS idf, n.num_docs
FROM range(20) b
LEFT JOIN (
  SELECT bucket, count(DISTINCT rid) AS doc_freq
  FROM (SELECT rid, (((h % 20) + 20) % 20) AS bucket FROM tok JOIN term USING (w)) GROUP BY bucket
) d ON d.bucket = b.range
CROSS JOIN (SELECT count(*) AS num_docs FROM labelled) n
