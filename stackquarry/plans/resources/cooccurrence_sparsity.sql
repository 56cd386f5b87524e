WITH members AS (
    SELECT 'raw' AS naming, program, resource_type AS item FROM program_resources WHERE resource_type IS NOT NULL
    UNION SELECT 'shared', program, shared_type FROM v_baskets
), pairs AS (
    SELECT naming, count(DISTINCT (a.item, b.item)) AS n
    FROM members a JOIN members b USING (naming, program) WHERE a.item < b.item GROUP BY naming
)
SELECT naming, count(DISTINCT program) AS n_programs, count(DISTINCT item) AS n_types,
       coalesce(any_value(n), 0) AS nonzero_pairs, n_types * (n_types - 1) // 2 AS possible_pairs,
       nonzero_pairs / nullif(possible_pairs, 0) * 100 AS pct_nonzero
FROM unnest(['raw', 'shared']) namings(naming) LEFT JOIN members USING (naming) LEFT JOIN pairs USING (naming)
GROUP BY naming
