-- roc_auc_score: exact ROC AUC of labelled posts scored by their length in code points, ties half.
SELECT sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) AS auc
FROM (
  SELECT score, pos, neg,
         coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM (
    SELECT length(tweet)::DOUBLE AS score,
           count(*) FILTER (WHERE lang = 'es') AS pos, count(*) FILTER (WHERE lang = 'en') AS neg
    FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es') GROUP BY score
  )
)
