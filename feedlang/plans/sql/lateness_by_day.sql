-- late_arrival_profile: per UTC arrival date, lines with a digit-string posting time, lines over an hour late, largest delay.
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE delay_s > 3600) AS n_late, max(delay_s) AS max_delay_s
FROM (
  SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day,
         (epoch_us(arrived_at) - TRY_CAST(timestamp_ms AS BIGINT) * 1000) / 1e6 AS delay_s
  FROM extracted WHERE regexp_full_match(timestamp_ms, '[0-9]+')
) WHERE delay_s IS NOT NULL
GROUP BY day
