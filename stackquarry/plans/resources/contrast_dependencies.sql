WITH links AS (
    SELECT DISTINCT program, tested, source_type, target_type
    FROM v_edges JOIN v_test_status USING (program)
    WHERE source_type IS NOT NULL AND target_type IS NOT NULL
), cells AS (
    SELECT source_type, target_type, count(*) FILTER (tested) AS a, count(*) FILTER (NOT tested) AS b,
           (SELECT count(DISTINCT program) FROM links WHERE tested) - a AS c,
           (SELECT count(DISTINCT program) FROM links WHERE NOT tested) - b AS d
    FROM links GROUP BY source_type, target_type HAVING count(*) >= 5
)
SELECT source_type, target_type, a AS n_tested, b AS n_untested,
       a / nullif(a + c, 0) AS support_tested, b / nullif(b + d, 0) AS support_untested,
       (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM cells
