WITH RECURSIVE members AS (SELECT DISTINCT program, tested FROM v_baskets JOIN v_test_status USING (program)),
held(program, tested, items) AS (
    SELECT program, tested, []::VARCHAR[] FROM members
    UNION ALL
    SELECT program, tested, list_append(items, shared_type)
    FROM held JOIN v_baskets USING (program)
    WHERE len(items) = 0 OR shared_type > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, shared_type) >= (SELECT greatest(5, count(*) / 50) FROM members)
), cells AS (
    SELECT items, count(*) FILTER (tested) AS a, count(*) FILTER (NOT tested) AS b,
           (SELECT count(*) FROM members WHERE tested) - a AS c,
           (SELECT count(*) FROM members WHERE NOT tested) - b AS d
    FROM held WHERE len(items) > 0 GROUP BY items
)
SELECT array_to_string(items, ',') AS itemset, a AS n_tested, b AS n_untested,
       a / nullif(a + c, 0) AS support_tested, b / nullif(b + d, 0) AS support_untested,
       (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM cells
