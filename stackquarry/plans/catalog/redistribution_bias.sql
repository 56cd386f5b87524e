SELECT *, share_redistributable / share_all AS ratio
FROM (
    SELECT solution, language, count(*) AS n_all, count(r.repository) AS n_redistributable,
           n_all / sum(n_all) OVER () AS share_all,
           n_redistributable / nullif(sum(n_redistributable) OVER (), 0) AS share_redistributable
    FROM (SELECT DISTINCT id, repository, solution, language FROM v_programs) p
    LEFT JOIN v_redistributable r ON r.repository = p.repository
    WHERE COLUMNS(p.*) IS NOT NULL
    GROUP BY solution, language
)
