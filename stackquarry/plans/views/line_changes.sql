-- The edits that have both texts, with the numbers of distinct lines that they add, remove and keep.
SELECT *, len(list_intersect(old_lines, new_lines)) AS lines_kept,
       len(new_lines) - lines_kept AS lines_added, len(old_lines) - lines_kept AS lines_removed
FROM (
    SELECT *,
           list_distinct(regexp_extract_all(initial_text, '[^\s\v](?:[^\n]*[^\s\v])?')) AS old_lines,
           list_distinct(regexp_extract_all(expected_text, '[^\s\v](?:[^\n]*[^\s\v])?')) AS new_lines
    FROM template_edits WHERE initial_text IS NOT NULL AND expected_text IS NOT NULL
)
