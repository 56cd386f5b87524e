-- Whether any row of a catalog program has tests.
SELECT id AS program, bool_or(has_tests) AS tested FROM v_programs WHERE id IS NOT NULL GROUP BY id
