WITH RECURSIVE reached(program, source, target) AS (
    SELECT program, source, target FROM v_edges
    UNION
    SELECT r.program, r.source, e.target FROM reached r JOIN v_edges e ON e.program = r.program AND e.source = r.target
), blocked AS (
    SELECT program, source FROM reached SEMI JOIN (SELECT * FROM reached WHERE source = target) USING (program, target)
), acyclic AS (
    SELECT * FROM v_edges ANTI JOIN blocked USING (program, source)
), paths(program, name, length) AS (
    SELECT program, name, 0 FROM v_nodes n ANTI JOIN blocked b ON b.program = n.program AND b.source = n.name
    UNION
    SELECT e.program, e.source, p.length + 1 FROM paths p JOIN acyclic e ON e.program = p.program AND e.target = p.name
)
SELECT program, name, max(length) AS depth, depth IS NULL AS reaches_cycle
FROM v_nodes LEFT JOIN paths USING (program, name)
GROUP BY program, name
