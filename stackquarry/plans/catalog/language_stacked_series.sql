SELECT language, solution, dense_rank() OVER (ORDER BY total DESC, language)::INT - 1 AS position, n, y1 - n AS y0, y1
FROM (
    SELECT *, sum(n) OVER (PARTITION BY language) AS total,
           sum(n) OVER (PARTITION BY language ORDER BY solution)::BIGINT AS y1
    FROM v_solution_languages
)
