WITH list_cells AS (
    SELECT 'programs' AS table_name, 'testing' AS column_name, testing AS cell FROM v_programs
    UNION ALL SELECT 'testing_files', 'techniques', techniques FROM v_testing_files
    UNION ALL SELECT 'testing_files', 'keywords', keywords FROM v_testing_files
), used AS (
    SELECT table_name, column_name, unnest(list_distinct(items)) AS value FROM list_cells JOIN v_lists USING (cell)
    UNION ALL SELECT 'programs', 'solution', solution FROM v_programs
    UNION ALL SELECT 'programs', 'language', language FROM v_programs
    UNION ALL SELECT 'testing_files', 'language', language FROM v_testing_files
)
SELECT table_name, column_name, 'undeclared' AS problem, value AS bad_value, count(*) AS n_rows
FROM used
WHERE NOT CASE column_name
    WHEN 'solution' THEN value IN ('AWS CDK', 'CDKTF', 'Pulumi')
    WHEN 'language' THEN value IN ('csharp', 'go', 'java', 'javascript', 'python', 'typescript')
                         OR (table_name = 'programs' AND value IN ('haskell', 'yaml'))
    WHEN 'keywords' THEN value IN (SELECT label FROM scan_rules WHERE rule_set = 'keyword')
    ELSE value IN ('awscdk', 'awscdk_assert', 'awscdk_snapshot', 'cdktf', 'cdktf_snapshot', 'cdktf_tf',
                   'pulumi_crossguard', 'pulumi_integration', 'pulumi_unit', 'pulumi_unit_mocking')
END
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'unreadable', cell, count(*)
FROM list_cells ANTI JOIN v_lists USING (cell)
WHERE cell IS NOT NULL
GROUP BY ALL
