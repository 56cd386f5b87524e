WITH listed AS (SELECT DISTINCT repository FROM search_hits),
own AS (SELECT path, folder, repository, solution FROM v_files JOIN listed USING (repository) WHERE NOT vendored),
contents AS (
    SELECT repository, count(*) AS n_files, list(path ORDER BY path) FILTER (solution IS NOT NULL) AS paths FROM own
    GROUP BY ALL
), tests AS (
    SELECT t.repository, p.path AS program
    FROM v_found_tests t JOIN own p ON p.solution IS NOT NULL AND starts_with(t.path, p.folder)
    QUALIFY row_number() OVER (PARTITION BY t.path ORDER BY length(p.folder) DESC, p.path) = 1
)
SELECT repository AS id, n_license_files IS NOT NULL AS downloaded, coalesce(licenses, []) AS licenses,
       redistributable IS TRUE AS redistributable, coalesce(paths, []) AS programs,
       coalesce(n_tests, 0) AS n_testing_files, coalesce(n_tested, 0) AS n_tested_programs,
       if(redistributable AND len(paths) > 0, n_files, 0) AS n_packaged_files
FROM listed
LEFT JOIN v_found_licenses USING (repository)
LEFT JOIN contents USING (repository)
LEFT JOIN (SELECT repository, count(*) AS n_tests, count(DISTINCT program) AS n_tested FROM tests GROUP BY ALL)
    USING (repository)
