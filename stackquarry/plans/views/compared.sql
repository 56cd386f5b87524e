-- The catalog programs that have a basket, with their repository and whether they are tested.
SELECT program, min(repository) AS repository, tested
FROM program_resources JOIN v_test_status USING (program) SEMI JOIN v_baskets USING (program)
GROUP BY program, tested
