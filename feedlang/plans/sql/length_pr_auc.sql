-- pr_auc_score: trapezoid area under precision against recall, from recall 0 at the top precision.
SELECT sum((r - prev_r) * (p + prev_p) / 2) AS pr_auc
FROM (
  SELECT r, p, coalesce(lag(r) OVER w, 0) AS prev_r, coalesce(lag(p) OVER w, first_value(p) OVER w) AS prev_p
  FROM (
    SELECT score, cum_pos / total_pos AS r, cum_pos / (cum_pos + cum_neg) AS p
    FROM (
      SELECT score, sum(pos) OVER c AS cum_pos, sum(neg) OVER c AS cum_neg, sum(pos) OVER () AS total_pos
      FROM (
        SELECT length(tweet)::DOUBLE AS score,
               count(*) FILTER (WHERE lang = 'es') AS pos, count(*) FILTER (WHERE lang = 'en') AS neg
        FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es') GROUP BY score
      )
      WINDOW c AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    )
  )
  WINDOW w AS (ORDER BY score DESC)
)
