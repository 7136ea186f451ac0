-- label_balance: rows per class label and their share of all lines.
SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT (CASE WHEN lang = 'en' THEN 0 WHEN lang = 'es' THEN 1 ELSE -1 END)::INTEGER AS label FROM extracted)
GROUP BY label
