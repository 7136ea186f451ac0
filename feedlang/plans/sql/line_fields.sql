-- extract_tweet_fields: text and lang of every landed line.
SELECT line_id, tweet, lang FROM extracted
