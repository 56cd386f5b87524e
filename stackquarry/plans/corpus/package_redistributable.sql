SELECT repository, count(*) FILTER (NOT vendored) AS n_files,
       coalesce(sum(size) FILTER (NOT vendored), 0)::BIGINT AS total_size, count(*) FILTER (vendored) AS n_excluded
FROM v_redistributable LEFT JOIN v_files USING (repository)
WHERE repository IN (SELECT repository FROM programs)
GROUP BY repository
