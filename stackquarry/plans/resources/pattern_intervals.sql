WITH draws AS (
    SELECT repository, draw, (
        SELECT count(*)
        FROM (SELECT sum(exp(-1) / factorial(n::INT)) OVER (ORDER BY n) AS below FROM range(13) counts(n))
        WHERE below <= ('0x' || md5(concat_ws(':', 0, repository, draw))[:8])::BIGINT / 2 ** 32
    ) AS times
    FROM (SELECT DISTINCT repository FROM v_compared), range(1, 201) numbers(draw)
), resampled AS (
    SELECT itemset, sum(times * holds) FILTER (tested) / sum(times) FILTER (tested)
                    - sum(times * holds) FILTER (NOT tested) / sum(times) FILTER (NOT tested) AS drawn
    FROM v_holdings JOIN draws USING (repository)
    WHERE times > 0
    GROUP BY itemset, draw
), observed AS (
    SELECT itemset, avg(holds) FILTER (tested) - avg(holds) FILTER (NOT tested) AS difference
    FROM v_holdings GROUP BY itemset
)
SELECT itemset, difference, stddev(drawn) AS std_error,
       quantile_cont(drawn, 0.025) AS low, quantile_cont(drawn, 0.975) AS high
FROM observed LEFT JOIN resampled USING (itemset)
GROUP BY itemset, difference
