WITH curated AS (
    SELECT DISTINCT scenario_id, difficulty, shared_type
    FROM (SELECT *, unnest(resource_types) AS resource_type FROM scenarios) JOIN resource_aliases USING (resource_type)
)
SELECT shared_type, count(program) AS n_programs, count(scenario_id) AS n_scenarios,
       n_programs / (SELECT nullif(count(DISTINCT program), 0) FROM v_baskets) AS program_share,
       n_scenarios / (SELECT nullif(count(DISTINCT scenario_id), 0) FROM curated) AS scenario_share,
       avg(difficulty) AS mean_difficulty
FROM (SELECT * FROM v_baskets UNION ALL BY NAME SELECT * FROM curated)
GROUP BY shared_type
