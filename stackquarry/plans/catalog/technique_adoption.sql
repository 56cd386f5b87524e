WITH complete AS (
    SELECT solution, language, id, items FROM v_programs LEFT JOIN v_lists ON testing = cell WHERE id IS NOT NULL
), totals AS (
    SELECT solution, language, count(DISTINCT id) FILTER (len(items) > 0) AS n_tested, count(DISTINCT id) AS total
    FROM complete GROUP BY ALL
)
SELECT solution, language, technique, count(DISTINCT id) AS n_programs, n_tested, total,
       n_programs / n_tested * 100 AS pct_of_tested
FROM (SELECT *, unnest(items) AS technique FROM complete) JOIN totals USING (solution, language)
GROUP BY solution, language, technique, n_tested, total
