SELECT a.source_type || ' > ' || a.target_type || ' > ' || b.target_type AS motif,
       list_sort(list(DISTINCT a.solution)) AS solutions, count(*) AS n_chains, count(DISTINCT a.program) AS n_programs
FROM v_edges a JOIN v_edges b ON b.program = a.program AND b.source = a.target AND b.target <> a.source
WHERE motif IS NOT NULL
GROUP BY motif
HAVING count(DISTINCT a.solution) > 1
