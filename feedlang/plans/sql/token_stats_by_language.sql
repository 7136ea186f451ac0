-- tokens_per_language: parsed posts, token occurrences and distinct tokens per language.
SELECT p.lang, p.n_rows, p.n_tokens, coalesce(d.n_distinct_tokens, 0) AS n_distinct_tokens
FROM (
  SELECT lang, count(*) AS n_rows,
         sum(len(list_filter(regexp_split_to_array(lower(tweet), '[^a-z0-9_]'), lambda t: t <> '')))::BIGINT AS n_tokens
  FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es') GROUP BY lang
) p LEFT JOIN (
  SELECT lang, count(DISTINCT token) AS n_distinct_tokens
  FROM (SELECT lang, unnest(list_filter(regexp_split_to_array(lower(tweet), '[^a-z0-9_]'), lambda t: t <> '')) AS token
        FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es'))
  GROUP BY lang
) d USING (lang)
