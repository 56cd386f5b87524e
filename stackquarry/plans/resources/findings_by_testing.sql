SELECT *, rate / nullif(other_rate, 0) AS risk_ratio
FROM (
    SELECT finding, tested, count(DISTINCT (program, name)) AS n_exposed,
           count(DISTINCT (program, name)) FILTER (flagged) AS n_flagged, n_flagged / n_exposed AS rate,
           coalesce(lag(rate) OVER both_groups, lead(rate) OVER both_groups) AS other_rate
    FROM v_setting_checks JOIN v_test_status USING (program)
    WHERE exposed
    GROUP BY finding, tested
    WINDOW both_groups AS (PARTITION BY finding ORDER BY tested)
)
