SELECT year(utc) || 'Q' || quarter(utc) AS period, date_trunc('quarter', utc)::DATE AS period_start, count(*) AS n
FROM repositories JOIN v_times ON created = cell
WHERE utc IS NOT NULL
GROUP BY ALL
