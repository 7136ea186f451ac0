-- keyed_train_test_split: train when the first 8 hex digits of MD5('42:' || line_id) mod 100 are below 70.
SELECT line_id, text, label,
       CASE WHEN ('0x' || substr(md5('42:' || line_id::VARCHAR), 1, 8))::UBIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS split
FROM (
  SELECT line_id, tweet AS text, (CASE WHEN lang = 'en' THEN 0 ELSE 1 END)::INTEGER AS label
  FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
)
