-- language_distribution: rows per extracted language, named from the code list where it matches exactly.
SELECT d.lang, c.name, d.n_rows, d.share
FROM (SELECT lang, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM extracted GROUP BY lang) d
LEFT JOIN lang_codes c ON c.code = d.lang
