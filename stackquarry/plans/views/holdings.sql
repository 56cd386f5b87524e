-- Each compared program with each set of types that is frequent among them, and whether it holds the set.
WITH RECURSIVE held(program, items) AS (
    SELECT program, []::VARCHAR[] FROM v_compared
    UNION ALL
    SELECT program, list_append(items, shared_type)
    FROM held JOIN v_baskets USING (program)
    WHERE len(items) = 0 OR shared_type > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, shared_type) >= (SELECT greatest(5, count(*) / 50) FROM v_compared)
)
SELECT array_to_string(items, ',') AS itemset, repository, tested, coalesce(holds, 0) AS holds
FROM (SELECT * FROM v_compared, (SELECT DISTINCT items FROM held WHERE len(items) > 0))
LEFT JOIN (SELECT *, 1 AS holds FROM held) USING (program, items)
