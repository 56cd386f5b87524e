WITH listed AS (
    SELECT id AS repository, list_sort(list_distinct(flatten(list(coalesce(items, []))))) AS paths
    FROM repositories r LEFT JOIN v_lists ON r.programs = cell WHERE id IS NOT NULL GROUP BY id
), found AS (
    SELECT repository, any_value(paths) AS paths, list_sort(list_distinct(list(id))) AS rebuilt
    FROM listed LEFT JOIN v_programs USING (repository) GROUP BY repository
)
SELECT repository, rebuilt, [path FOR path IN rebuilt IF NOT list_contains(paths, path)] AS not_listed,
       [path FOR path IN paths IF NOT list_contains(rebuilt, path)] AS not_found
FROM found
WHERE rebuilt <> paths
