-- Continuation: tok (one row per token occurrence of a labelled post) and term (each distinct token
-- with its standard MurmurHash3 x86 32-bit value, seed 42, as a signed integer h). Tokens are ASCII.
, labelled AS (
  SELECT rid, line_id, tweet AS text, lang FROM extracted WHERE tweet IS NOT NULL AND lang IN ('en', 'es')
), tok AS (
  SELECT rid, line_id, lang, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS w FROM labelled
), blocks AS (
  SELECT w, length(w) AS n,
         [ list_sum([ ascii(w[i + j + 1])::HUGEINT << (8 * j)
                      FOR j IN range(least(4, length(w) - i)) ]) * 3432918353 % 4294967296
           FOR i IN range(0, length(w), 4) ] AS ks
  FROM (SELECT DISTINCT w FROM tok)
), mixed AS (
  SELECT w, n, [ ((k << 15) % 4294967296 + (k >> 17)) * 461845907 % 4294967296 FOR k IN ks ] AS ks
  FROM blocks
), body AS (
  SELECT w, xor(xor(
           list_reduce(list_prepend(42::HUGEINT, ks[1 : n // 4]), lambda h, k:
             (((xor(h, k) << 13) % 4294967296 + (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296),
           CASE WHEN n % 4 > 0 THEN ks[-1] ELSE 0 END), n::HUGEINT) AS h
  FROM mixed
), f1 AS (SELECT w, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM body
), f2 AS (SELECT w, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM f1
), f3 AS (SELECT w, xor(h, h >> 16) AS h FROM f2
), term AS (SELECT w, (h - (h >> 31) * 4294967296)::BIGINT AS h FROM f3)
