SELECT count(*) FILTER (n > 0) AS nonzero, count(*) AS cells, nonzero / nullif(cells, 0) * 100 AS pct,
       nonzero || '/' || cells || ' (' || round_even(pct, 0)::INT || '%)' AS label
FROM v_solution_languages
