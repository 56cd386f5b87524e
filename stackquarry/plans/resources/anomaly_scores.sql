WITH sizes AS (
    SELECT program, count(*) AS n_resources, count(DISTINCT resource_type) AS n_types,
           coalesce(any_value(n), 0) AS n_edges
    FROM v_nodes LEFT JOIN (SELECT program, count(*) AS n FROM v_edges GROUP BY program) USING (program)
    GROUP BY program
), features AS (
    SELECT *, unnest([1, 2, 3]) AS feature, unnest([n_resources, n_types, n_edges])::DOUBLE AS value FROM sizes
), norms AS (
    SELECT feature, median(value) AS centre, mad(value) AS deviation
    FROM features JOIN v_test_status USING (program) WHERE tested GROUP BY feature
)
SELECT program, n_resources, n_types, n_edges, max(abs(value - centre) / (1.4826 * greatest(deviation, 1))) AS score,
       score > 3.5 AS is_anomaly
FROM features LEFT JOIN norms USING (feature)
GROUP BY program, n_resources, n_types, n_edges
