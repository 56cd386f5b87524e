SELECT *, format('{:,} rows, {} columns', n_rows, n_cols) AS label
FROM (
    SELECT 'programs' AS table_name, count(*) AS n_rows, 10 AS n_cols FROM programs
    UNION ALL SELECT 'repositories', count(*), 14 FROM repositories
    UNION ALL SELECT 'testing_files', count(*), 5 FROM testing_files
)
