WITH listed AS (
    SELECT id AS program,
           list_sort(list_distinct(flatten(list(coalesce(files.items, []))))) AS listed_tests,
           list_sort(list_distinct(flatten(list(coalesce(kinds.items, []))))) AS listed_testing
    FROM v_programs LEFT JOIN v_lists files ON tests = files.cell LEFT JOIN v_lists kinds ON testing = kinds.cell
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT program, list_sort(list_distinct(list(file))) AS tests,
       list_sort(list_distinct(flatten(list(coalesce(items, []))))) AS testing,
       tests <> any_value(listed_tests) AS tests_differ, testing <> any_value(listed_testing) AS testing_differs
FROM listed LEFT JOIN v_testing_files USING (program) LEFT JOIN v_lists ON techniques = cell
GROUP BY program
HAVING tests_differ OR testing_differs
