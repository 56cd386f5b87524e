SELECT program, count(*) AS n_resources, coalesce(sum(dependents), 0)::BIGINT AS n_edges,
       coalesce(max(dependents), 0) AS max_dependents, any_value(lines) AS n_lines
FROM v_nodes
LEFT JOIN (SELECT program, target AS name, count(*) AS dependents FROM v_edges GROUP BY ALL) USING (program, name)
LEFT JOIN (SELECT program, sum(n_lines)::BIGINT AS lines FROM v_program_lines GROUP BY program) USING (program)
GROUP BY program
