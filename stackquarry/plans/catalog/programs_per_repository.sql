SELECT count(*) AS n_repositories, median(n::DOUBLE) AS median_programs, avg(n) AS mean_programs,
       max(n) AS max_programs,
       count(*) FILTER (n = 1) AS n_single, n_single / nullif(n_repositories, 0) * 100 AS pct_single
FROM (SELECT count(*) AS n FROM programs WHERE repository IS NOT NULL GROUP BY repository)
