WITH uses AS (
    SELECT repository, solution, date_trunc('quarter', min(utc)) AS start
    FROM v_programs p JOIN repositories r ON r.id = p.repository JOIN v_times ON created = cell
    WHERE solution IS NOT NULL AND utc IS NOT NULL
    GROUP BY repository, solution
), grid AS (
    SELECT solution, unnest((SELECT generate_series(min(start), max(start), INTERVAL 3 MONTH) FROM uses)) AS start
    FROM (SELECT DISTINCT solution FROM uses)
)
SELECT solution, year(start) || 'Q' || quarter(start) AS period, count(repository) AS n,
       sum(n) OVER (PARTITION BY solution ORDER BY start)::BIGINT AS cumulative, n / any_value(total) * 100 AS pct
FROM grid
LEFT JOIN uses USING (solution, start)
LEFT JOIN (SELECT start, count(DISTINCT repository) AS total FROM uses GROUP BY start) USING (start)
GROUP BY solution, start
