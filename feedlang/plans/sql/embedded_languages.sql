-- embedded_language_agreement: how often the lang of a retweeted or quoted post differs from the top-level one.
, embedded AS (
  SELECT rid, CASE key WHEN 'quoted_status' THEN 'quote' ELSE 'retweet' END AS kind, post ->> '$.lang' AS inner_lang
  FROM (
    SELECT o.rid, e.key, e.value AS post, row_number() OVER (PARTITION BY o.rid, e.key ORDER BY e.id DESC) AS k
    FROM objects o, json_each(o.value) e WHERE e.key IN ('retweeted_status', 'quoted_status')
  ) WHERE k = 1 AND json_type(post, '$.lang') = 'VARCHAR'
)
SELECT kind, lang, count(*) AS n_posts, count(*) FILTER (WHERE lang <> inner_lang) AS n_differ,
       count(*) FILTER (WHERE lang <> inner_lang) / count(*) AS differ_share
FROM embedded JOIN extracted USING (rid)
WHERE lang IS NOT NULL
GROUP BY kind, lang
