-- drop_missing_text and parse_all_languages: lines whose text is present, any language.
SELECT line_id, tweet, lang FROM extracted WHERE tweet IS NOT NULL
