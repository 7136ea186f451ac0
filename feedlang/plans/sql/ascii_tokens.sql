-- tokenize_tweets: lower-case, split at every character other than a-z, 0-9 and underscore, drop empties.
SELECT line_id, list_filter(regexp_split_to_array(lower(tweet), '[^a-z0-9_]'), lambda t: t <> '') AS tokens
FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
