WITH steps AS (
    SELECT DISTINCT program, change_type || ':' || shared_type AS step, committed_at
    FROM v_changes JOIN resource_aliases USING (resource_type)
), singles AS (
    SELECT program, step AS head, min(committed_at) AS reached FROM steps GROUP BY ALL
), doubles AS (
    SELECT program, head || ' > ' || step AS sequence, min(committed_at) AS completed
    FROM singles JOIN steps USING (program) WHERE committed_at > reached GROUP BY ALL
), shown AS (
    SELECT program, sequence, 2 AS n_steps FROM doubles
    UNION SELECT program, sequence || ' > ' || step, 3 FROM doubles JOIN steps USING (program)
    WHERE committed_at > completed
)
SELECT sequence, n_steps, count(*) AS n_programs, n_programs / (SELECT count(DISTINCT program) FROM steps) AS support
FROM shown
GROUP BY sequence, n_steps
HAVING n_programs >= (SELECT greatest(3, count(DISTINCT program) / 50) FROM steps)
