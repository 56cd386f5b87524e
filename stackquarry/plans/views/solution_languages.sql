-- Every seen tool with every seen language, and its programs.
WITH counts AS (
    SELECT solution, language, count(*) AS n FROM v_programs WHERE solution IS NOT NULL AND language IS NOT NULL
    GROUP BY ALL
)
SELECT solution, language, coalesce(n, 0) AS n
FROM (SELECT DISTINCT solution, unnest((SELECT list(DISTINCT language) FROM counts)) AS language FROM counts)
LEFT JOIN counts USING (solution, language)
