WITH RECURSIVE links AS (SELECT program, source, target FROM v_edges UNION SELECT program, target, source FROM v_edges),
reached(program, name, origin) AS (
    SELECT program, name, name FROM v_nodes
    UNION
    SELECT r.program, l.target, r.origin
    FROM reached r JOIN links l ON l.program = r.program AND l.source = r.name
    WHERE r.origin < l.target
)
SELECT program, name, min(origin) AS component, count(*) OVER (PARTITION BY program, component) AS component_size
FROM reached
GROUP BY program, name
