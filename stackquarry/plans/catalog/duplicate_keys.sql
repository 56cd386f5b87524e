WITH entries AS (
    SELECT 'repositories' AS table_name, id::VARCHAR AS key_value, to_json(r) AS cells FROM v_repositories r
    UNION ALL SELECT 'programs', id, to_json(p) FROM (SELECT * EXCLUDE (has_tests) FROM v_programs) p
    UNION ALL SELECT 'testing_files', file, to_json(t) FROM v_testing_files t
), repeated AS (
    SELECT table_name, key_value, count(*) AS n_rows, list(DISTINCT cells) AS versions
    FROM entries WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
)
SELECT table_name, key_value, n_rows, len(versions) AS n_versions,
       list_sort([
           name FOR name IN json_keys(versions[1])
           IF list_unique([json_extract(version, name)::VARCHAR FOR version IN versions]) > 1
       ]) AS differing_columns
FROM repeated
