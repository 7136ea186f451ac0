-- language_drift_by_day: per UTC arrival date, shares of lines parsing as en, es, another language, or unusable.
SELECT day, count(*) AS n_lines,
       count(*) FILTER (WHERE tweet IS NOT NULL AND lang = 'en') / count(*) AS share_en,
       count(*) FILTER (WHERE tweet IS NOT NULL AND lang = 'es') / count(*) AS share_es,
       count(*) FILTER (WHERE tweet IS NOT NULL AND (lang IS NULL OR lang NOT IN ('en', 'es'))) / count(*) AS share_other,
       count(*) FILTER (WHERE tweet IS NULL) / count(*) AS share_unusable
FROM (SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day, tweet, lang FROM extracted)
GROUP BY day
