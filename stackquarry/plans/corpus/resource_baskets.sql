WITH lines AS (SELECT path, unnest(string_split(content, chr(10))) AS line FROM v_code),
calls AS (
    SELECT path, lower(replace(unnest(regexp_extract_all(line, '(\w+\.\w+)\(', 1)), '.New', '.')) AS call_name
    FROM lines WHERE NOT regexp_matches(line, '^[ \t]*(//|#)')
)
SELECT program, list_sort(list(DISTINCT call_name)) AS call_names, count(*) AS n_calls
FROM calls JOIN v_owners USING (path)
WHERE call_name IN (SELECT call_name FROM resource_aliases)
GROUP BY program
