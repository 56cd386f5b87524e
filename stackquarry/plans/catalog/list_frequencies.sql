WITH cells AS (
    SELECT 'repositories.licenses' AS list_name, licenses AS cell FROM repositories
    UNION ALL SELECT 'programs.testing', testing FROM programs
    UNION ALL SELECT 'testing_files.techniques', techniques FROM testing_files
    UNION ALL SELECT 'testing_files.keywords', keywords FROM testing_files
), readable AS (
    SELECT list_name, items, count(*) OVER (PARTITION BY list_name) AS total FROM cells JOIN v_lists USING (cell)
)
SELECT list_name, item, count(*) AS n, n / total * 100 AS pct
FROM (SELECT list_name, total, unnest(list_distinct(items)) AS item FROM readable)
GROUP BY list_name, item, total
