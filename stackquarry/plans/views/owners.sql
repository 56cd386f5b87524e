-- The catalog program around each file.
SELECT path, id AS program, directory
FROM (
    SELECT path, unnest([path[:i - 1] FOR i IN range(1, length(path) + 1) IF path[i] = '/']) AS directory
    FROM source_files
)
JOIN v_programs USING (directory)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY path ORDER BY length(directory) DESC, id) = 1
