SELECT solution, row_number() OVER (ORDER BY count(*) DESC, solution)::INT - 1 AS position, count(*) AS n,
       n / any_value(total) * 100 AS pct, format('{:,}{}({:.1f}%)', n, chr(10), pct) AS label
FROM (SELECT solution, count(*) OVER () AS total FROM v_programs)
WHERE solution IS NOT NULL
GROUP BY solution
