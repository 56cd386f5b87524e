-- The references that name another resource of the same program.
SELECT DISTINCT s.program, s.name AS source, t.name AS target, s.shared_type AS source_type,
       t.shared_type AS target_type,
       s.solution
FROM (SELECT *, unnest(refs) AS ref FROM v_nodes) s
JOIN v_nodes t ON t.program = s.program AND t.name = s.ref AND t.name <> s.name
