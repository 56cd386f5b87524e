SELECT solution, providers, count(DISTINCT program) AS n_programs, count(DISTINCT repository) AS n_repositories,
       count(*) AS n_resources, n_programs / sum(n_programs) OVER (PARTITION BY solution) * 100 AS pct
FROM v_nodes
JOIN (
    SELECT program, solution, string_agg(DISTINCT provider, '+' ORDER BY provider) AS providers FROM v_nodes
    GROUP BY ALL
) USING (program, solution)
GROUP BY solution, providers
