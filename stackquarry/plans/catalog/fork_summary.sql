SELECT count(*) AS n_rows, median(forks::DOUBLE) AS median_forks, avg(forks) AS mean_forks,
       quantile_cont(forks::DOUBLE, 0.99::DOUBLE) AS p99_forks, count(*) FILTER (forks = 0) AS n_zero,
       n_zero / nullif(n_rows, 0) * 100 AS pct_zero
FROM repositories
