-- client_mix_by_language: parsed posts per posting client (the link text of source) and language, with shares.
SELECT lang, client, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY lang) AS share
FROM (
  SELECT lang,
         CASE WHEN regexp_extract(source, '^<a [^>]*>(.*)</a>\z', 1) <> ''
              THEN regexp_extract(source, '^<a [^>]*>(.*)</a>\z', 1) ELSE source END AS client,
         count(*) AS n_rows
  FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
  GROUP BY ALL
)
