SELECT repository, count(*) FILTER (vendored) AS n_excluded, count(*) FILTER (NOT vendored) AS n_files,
       sum(if(vendored, 0, size))::BIGINT AS total_size, count(*) FILTER (NOT vendored AND content IS NULL) AS n_binary,
       count(solution) FILTER (NOT vendored) AS n_project_files,
       repository IN (SELECT id FROM repositories WHERE id IS NOT NULL) AS in_catalog
FROM v_files
GROUP BY repository
