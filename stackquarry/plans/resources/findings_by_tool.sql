SELECT *, rate / nullif(other_rate, 0) AS risk_ratio
FROM (
    SELECT finding, solution, count(DISTINCT (program, name)) AS n_exposed,
           count(DISTINCT (program, name)) FILTER (flagged) AS n_flagged, n_flagged / n_exposed AS rate,
           (sum(n_flagged) OVER everywhere - n_flagged)
               / nullif(sum(n_exposed) OVER everywhere - n_exposed, 0) AS other_rate
    FROM v_setting_checks
    WHERE exposed AND solution IS NOT NULL
    GROUP BY finding, solution
    WINDOW everywhere AS (PARTITION BY finding)
)
