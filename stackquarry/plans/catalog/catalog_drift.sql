SELECT DISTINCT *
FROM (
    SELECT id AS program,
           unnest(['directory', 'solution', 'language', 'name', 'description', 'runtime']) AS column_name,
           unnest([s.directory, s.solution, s.language, s.name, s.description, s.runtime]) AS stored,
           unnest([f.directory, f.solution, f.language, f.name, f.description, f.runtime]) AS found
    FROM v_programs s JOIN v_found_programs f USING (id)
)
WHERE found IS NOT NULL AND found IS DISTINCT FROM stored
