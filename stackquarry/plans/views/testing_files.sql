-- Testing files with missing cells as null.
SELECT CASE WHEN NOT list_contains(markers, COLUMNS(testing_files.*)) THEN COLUMNS(testing_files.*) END
FROM testing_files, v_missing
