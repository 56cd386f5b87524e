-- Programs with missing cells as null.
SELECT *, coalesce(testing <> '[]', false) AS has_tests
FROM (
    SELECT repository,
           CASE WHEN NOT list_contains(markers, COLUMNS(programs.* EXCLUDE (repository)))
                THEN COLUMNS(programs.* EXCLUDE (repository)) END
    FROM programs, v_missing
)
