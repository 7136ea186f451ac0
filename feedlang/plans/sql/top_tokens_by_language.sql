-- top_tokens_by_language: the 20 most frequent tokens per language, ties by token.
SELECT lang, rank::INTEGER AS rank, token, n FROM (
  SELECT lang, token, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, token ASC) AS rank
  FROM (
    SELECT lang, token, count(*) AS n
    FROM (SELECT lang, unnest(list_filter(regexp_split_to_array(lower(tweet), '[^a-z0-9_]'), lambda t: t <> '')) AS token
          FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es'))
    GROUP BY lang, token
  )
) WHERE rank <= 20
