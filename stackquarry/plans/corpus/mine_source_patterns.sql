WITH RECURSIVE owned AS (
    SELECT path, content, id AS program, solution FROM v_code JOIN v_found_programs ON starts_with(path, directory || '/')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY length(directory) DESC, id) = 1
),
calls AS (
    SELECT program, solution, lower(replace(unnest(regexp_extract_all(line, '(\w+\.\w+)\(', 1)), '.New', '.')) AS call_name
    FROM (SELECT program, solution, unnest(string_split(content, chr(10))) AS line FROM owned)
    WHERE NOT regexp_matches(line, '^[ \t]*(//|#)')
),
baskets AS (SELECT DISTINCT program, calls.solution, shared_type FROM calls JOIN resource_aliases USING (call_name)),
tools AS (SELECT solution, count(DISTINCT program) AS size FROM baskets GROUP BY ALL),
held(program, solution, items) AS (
    SELECT DISTINCT program, solution, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT program, solution, list_append(items, shared_type)
    FROM held JOIN baskets USING (program, solution) JOIN tools USING (solution)
    WHERE len(items) = 0 OR shared_type > items[-1]
    QUALIFY count(*) OVER (PARTITION BY solution, items, shared_type) >= greatest(5, size / 50)
),
programs AS (
    SELECT solution, list(shared_type) AS types,
           program IN (SELECT program FROM owned JOIN v_found_tests USING (path)) AS tested
    FROM baskets GROUP BY program, solution
)
SELECT array_to_string(items, ',') AS itemset, solution, count(*) FILTER (list_has_all(types, items)) AS n_programs,
       count(*) FILTER (list_has_all(types, items) AND tested) AS n_tested, n_programs / count(*) AS support,
       avg(support) OVER (PARTITION BY items) AS balanced_support
FROM (SELECT DISTINCT items FROM held WHERE len(items) > 0), programs
GROUP BY items, solution
