SELECT solution,
       CASE WHEN forks IS NULL THEN 'unknown' WHEN forks < 1 THEN '0' WHEN forks < 10 THEN '1-9'
            WHEN forks < 100 THEN '10-99' ELSE '100+' END AS fork_band,
       count(DISTINCT id) AS n_programs, count(DISTINCT repository) AS n_repositories,
       count(DISTINCT id) FILTER (has_tests) AS tested_programs,
       count(DISTINCT repository) FILTER (has_tests) AS tested_repositories,
       tested_programs / n_programs * 100 AS pct_tested
FROM v_programs
LEFT JOIN (SELECT id AS repository, max(forks) AS forks FROM repositories GROUP BY id) USING (repository)
WHERE id IS NOT NULL AND repository IS NOT NULL AND solution IS NOT NULL
GROUP BY solution, fork_band
