SELECT solution, count(DISTINCT id) AS n_programs, count(DISTINCT id) FILTER (own) AS n_own,
       count(DISTINCT id) FILTER (inherited) AS n_repository, count(DISTINCT id) FILTER (beside) AS n_readme,
       count(DISTINCT id) FILTER (own OR inherited OR beside) AS n_any, n_any / n_programs * 100 AS pct_any
FROM (
    SELECT id, solution, description IS NOT NULL AS own,
           repository IN (SELECT id FROM v_repositories WHERE description IS NOT NULL) AS inherited,
           directory || '/' IN (
               SELECT folder FROM v_files WHERE NOT vendored AND lower(file_name) IN ('readme', 'readme.md')
           ) AS beside
    FROM v_programs
)
WHERE id IS NOT NULL AND solution IS NOT NULL
GROUP BY solution
