SELECT solution, row_number() OVER (ORDER BY solution)::INT - 1 AS position,
       count(*) FILTER (has_tests) AS tested, count(*) AS total,
       round_even(tested / total * 100 * 10, 0) / 10 AS pct_tested, format('{:.1f}%', pct_tested) AS label
FROM v_programs
WHERE solution IS NOT NULL
GROUP BY solution
