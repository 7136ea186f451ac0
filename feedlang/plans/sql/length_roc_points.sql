-- roc_curve_points: for each distinct length score, shares of positives and negatives scoring at least it.
SELECT score AS threshold,
       sum(pos) OVER w / sum(pos) OVER () AS tpr,
       sum(neg) OVER w / sum(neg) OVER () AS fpr
FROM (
  SELECT length(tweet)::DOUBLE AS score,
         count(*) FILTER (WHERE lang = 'es') AS pos, count(*) FILTER (WHERE lang = 'en') AS neg
  FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es') GROUP BY score
)
WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
