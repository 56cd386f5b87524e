WITH RECURSIVE reached(program, source, target) AS (
    SELECT program, source, target FROM v_edges
    UNION
    SELECT r.program, r.source, e.target FROM reached r JOIN v_edges e ON e.program = r.program AND e.source = r.target
)
SELECT there.program, there.source AS name, min(there.target) AS cycle, count(*) AS cycle_size
FROM reached there
JOIN reached back ON back.program = there.program AND back.source = there.target AND back.target = there.source
GROUP BY there.program, there.source
