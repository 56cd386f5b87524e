SELECT program, description, string_agg(content, chr(10) ORDER BY path) AS code, count(*) AS n_files, tested
FROM v_code
JOIN v_redistributable USING (repository)
JOIN v_owners USING (path)
JOIN v_test_status USING (program)
JOIN (
    SELECT id AS program, min(description) AS description
    FROM v_programs WHERE len(regexp_extract_all(description, '[^\s\v]+')) >= 3 GROUP BY id
) USING (program)
WHERE content <> ''
GROUP BY ALL
