-- keep_target_languages: lines whose language is exactly en or es, whatever their text.
SELECT line_id, tweet, lang FROM extracted WHERE lang IN ('en', 'es')
