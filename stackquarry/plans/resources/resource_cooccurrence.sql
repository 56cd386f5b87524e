WITH counted AS (SELECT *, count(*) OVER (PARTITION BY shared_type) AS n FROM v_baskets)
SELECT a.shared_type AS type_a, b.shared_type AS type_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both / (a.n + b.n - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT program) FROM v_baskets) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.program = b.program AND a.shared_type < b.shared_type
GROUP BY type_a, type_b, a.n, b.n
