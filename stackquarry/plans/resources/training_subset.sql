WITH RECURSIVE offers AS MATERIALIZED (
    SELECT id AS program, list(DISTINCT to_json([p.solution, language, provider, shared_type])::VARCHAR) AS cases
    FROM v_programs p JOIN v_redistributable USING (repository) JOIN v_nodes n ON n.program = p.id
    WHERE p.solution IN ('AWS CDK', 'CDKTF', 'Pulumi') AND provider IN ('aws', 'azure', 'gcp')
      AND language IN ('csharp', 'go', 'haskell', 'java', 'javascript', 'python', 'typescript', 'yaml')
    GROUP BY id
), picks(rank, program, n_new, covered) AS (
    SELECT 0, NULL::VARCHAR, 0::BIGINT, []::VARCHAR[]
    UNION ALL
    (SELECT rank + 1, offers.program, len(cases) - len(list_intersect(cases, covered)) AS gain,
            list_distinct(covered || cases)
     FROM picks, offers
     WHERE rank < 100 AND gain > 0
     ORDER BY gain DESC, md5(offers.program)
     LIMIT 1)
)
SELECT rank, program, n_new, len(covered) AS n_covered,
       n_covered / (SELECT count(DISTINCT item) FROM (SELECT unnest(cases) AS item FROM offers)) AS coverage
FROM picks
WHERE rank > 0
