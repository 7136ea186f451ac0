-- kept_rows_by_hour: parsed posts per UTC arrival hour and language.
SELECT to_timestamp(floor(epoch_us(arrived_at) / 3600000000) * 3600) AS hour, lang, count(*) AS n_rows
FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
GROUP BY ALL
