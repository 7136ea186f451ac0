-- stream_hourly_language_counts: parsed posts per UTC hour of their timestamp_ms posting time.
SELECT to_timestamp(floor(ms / 3600000) * 3600) AS window_start, lang, count(*) AS n_rows
FROM (
  SELECT lang, TRY_CAST(timestamp_ms AS BIGINT) AS ms FROM extracted
  WHERE tweet IS NOT NULL AND lang IN ('en', 'es') AND regexp_full_match(timestamp_ms, '[0-9]+')
) WHERE ms IS NOT NULL
GROUP BY ALL
