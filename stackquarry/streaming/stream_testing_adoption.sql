SELECT solution, language, count(DISTINCT id) FILTER (has_tests) AS tested, count(DISTINCT id) AS total,
       tested / total * 100 AS pct_tested
FROM v_programs
WHERE id IS NOT NULL AND solution IS NOT NULL AND language IS NOT NULL
GROUP BY solution, language
