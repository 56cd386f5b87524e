-- The sets of types that at least 2% of the programs and at least 5 hold, grown one type at a time.
WITH RECURSIVE total AS (SELECT count(DISTINCT program) AS n FROM v_baskets),
held(program, items) AS (
    SELECT DISTINCT program, []::VARCHAR[] FROM v_baskets
    UNION ALL
    SELECT program, list_append(items, shared_type)
    FROM held JOIN v_baskets USING (program)
    WHERE len(items) = 0 OR shared_type > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, shared_type) >= (SELECT greatest(5, n / 50) FROM total)
)
SELECT items, count(*) AS n_programs, count(*) / (SELECT n FROM total) AS support FROM held WHERE len(items) > 0
GROUP BY items
