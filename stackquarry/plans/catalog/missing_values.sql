WITH counts AS (
    SELECT 'programs' AS table_name, count(*) AS n_rows,
           ['id', 'repository', 'directory', 'solution', 'language', 'name', 'description', 'runtime', 'testing',
            'tests'] AS names,
           [count(id), count(repository), count(directory), count(solution), count(language), count(name),
            count(description), count(runtime), count(testing), count(tests)] AS present
    FROM v_programs
    UNION ALL
    SELECT 'repositories', count(*),
           ['id', 'url', 'downloaded', 'name', 'description', 'licenses', 'redistributable', 'created', 'updated',
            'pushed', 'fork', 'forks', 'archive', 'programs'],
           [count(id), count(url), count(downloaded), count(name), count(description), count(licenses),
            count(redistributable), count(created), count(updated), count(pushed), count(fork), count(forks),
            count(archive), count(programs)]
    FROM v_repositories
)
SELECT table_name, unnest(names) AS column_name, unnest(range(len(names)))::INT AS position,
       n_rows - unnest(present) AS n_missing, n_rows
FROM counts
