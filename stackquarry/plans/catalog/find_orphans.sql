SELECT problem, item, count(*) AS n_rows
FROM (
    SELECT 'program_without_repository' AS problem, p.id AS item
    FROM v_programs p ANTI JOIN repositories r ON p.repository = r.id
    UNION ALL
    SELECT 'test_without_program', file FROM v_testing_files t ANTI JOIN v_programs p ON t.program = p.id
    UNION ALL
    SELECT 'repository_without_program', r.id::VARCHAR FROM repositories r ANTI JOIN programs p ON p.repository = r.id
    UNION ALL
    SELECT 'tested_program_without_test', id FROM v_programs p ANTI JOIN v_testing_files t ON t.program = p.id
    WHERE has_tests
)
WHERE item IS NOT NULL
GROUP BY ALL
