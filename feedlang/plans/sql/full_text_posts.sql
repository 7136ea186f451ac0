-- parse_full_text: English and Spanish posts with the first string of extended_tweet.full_text, full_text and text.
, texts AS (
  SELECT rid,
         max(CASE WHEN key = 'extended_tweet' AND json_type(post, '$.full_text') = 'VARCHAR' THEN post ->> '$.full_text' END) AS extended,
         max(CASE WHEN key = 'full_text' AND json_type(post) = 'VARCHAR' THEN post ->> '$' END) AS whole
  FROM (
    SELECT o.rid, e.key, e.value AS post, row_number() OVER (PARTITION BY o.rid, e.key ORDER BY e.id DESC) AS k
    FROM objects o, json_each(o.value) e WHERE e.key IN ('extended_tweet', 'full_text')
  ) WHERE k = 1 GROUP BY rid
)
SELECT line_id, coalesce(extended, whole, tweet) AS full_text, lang
FROM extracted LEFT JOIN texts USING (rid)
WHERE lang IN ('en', 'es') AND coalesce(extended, whole, tweet) IS NOT NULL
