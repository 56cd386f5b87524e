SELECT e.program, e.source, e.target, e.source_type, e.target_type, back.source IS NOT NULL AS mutual
FROM v_edges e LEFT JOIN v_edges back ON back.program = e.program AND back.source = e.target AND back.target = e.source
