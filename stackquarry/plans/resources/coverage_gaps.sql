SELECT solution, language, provider, count(DISTINCT id) AS n_programs, count(DISTINCT repository) AS n_repositories,
       CASE WHEN n_programs = 0 THEN 'missing' WHEN n_programs < 30 THEN 'thin' ELSE 'covered' END AS status
FROM (
    SELECT *
    FROM unnest(['AWS CDK', 'CDKTF', 'Pulumi']) s(solution),
         unnest(['csharp', 'go', 'haskell', 'java', 'javascript', 'python', 'typescript', 'yaml']) l(language),
         unnest(['aws', 'azure', 'gcp']) p(provider)
)
LEFT JOIN (
    SELECT p.id, p.repository, p.solution, p.language, n.provider
    FROM v_programs p JOIN v_redistributable USING (repository) JOIN v_nodes n ON n.program = p.id
) USING (solution, language, provider)
GROUP BY solution, language, provider
