-- author_concentration: each kept language's ten heaviest authors, their share and running share of its posts.
SELECT lang, rank::INTEGER AS rank, partition_key, n_rows, n_rows / total AS share, running / total AS cumulative_share
FROM (
  SELECT lang, partition_key, n_rows, total,
         row_number() OVER w AS rank,
         sum(n_rows) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM (
    SELECT lang, partition_key, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY lang) AS total
    FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es') GROUP BY lang, partition_key
  )
  WINDOW w AS (PARTITION BY lang ORDER BY partition_key IS NULL, n_rows DESC, partition_key ASC)
) WHERE rank <= 10 AND partition_key IS NOT NULL
