WITH residuals AS (
    SELECT *, avg(holds) OVER side AS support, (holds - support) / count(*) OVER side * if(tested, 1, -1) AS residual
    FROM v_holdings
    WINDOW side AS (PARTITION BY itemset, tested)
), clusters AS (
    SELECT itemset, max(holds) AS holds, sum(residual) AS residual,
           max(support) FILTER (tested) AS of_tested, max(support) FILTER (NOT tested) AS of_untested
    FROM residuals GROUP BY itemset, repository
), estimates AS (
    SELECT itemset, sum(holds)::BIGINT AS n_repositories, max(of_tested) - max(of_untested) AS difference,
           CASE WHEN difference IS NOT NULL THEN sqrt(sum(residual * residual)) END AS std_error
    FROM clusters GROUP BY itemset
), tests AS (
    -- The normal tail, by Simpson's rule over the twelve standard deviations beyond the statistic.
    SELECT *, CASE WHEN std_error >= 1e-9 THEN least(1, list_sum([
        exp(-pow(abs(difference) / std_error + step / 200, 2) / 2) * CASE WHEN step = 0 THEN 1 ELSE 2 + step % 2 * 2 END
        FOR step IN range(2400)
    ]) / 600 * sqrt(2 / pi())) END AS p
    FROM estimates
), adjusted AS (
    SELECT *, min(ratio) OVER (ORDER BY p DESC NULLS FIRST) AS q
    FROM (SELECT *, p * count(p) OVER () / count(p) OVER (ORDER BY p) AS ratio FROM tests)
)
SELECT * EXCLUDE (p, q, ratio), if(p < 1e-9, 0, p) AS p_value, if(q < 1e-9, 0, q) AS q_value,
       coalesce(q <= 0.05, false) AS significant
FROM adjusted
