WITH usable AS (
    SELECT scenario_id, program, embedding::DOUBLE[] AS vector
    FROM (SELECT scenario_id, embedding FROM scenarios UNION ALL BY NAME SELECT * FROM program_vectors)
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
        AND len([x FOR x IN embedding IF x <> 0]) > 0
)
SELECT scenario_id,
       row_number() OVER (PARTITION BY scenario_id ORDER BY round(similarity, 9) DESC, program)::INT AS rank,
       program, similarity
FROM (
    SELECT s.scenario_id, p.program, list_cosine_similarity(s.vector, p.vector) AS similarity
    FROM usable s JOIN usable p ON s.scenario_id IS NOT NULL AND p.program IS NOT NULL
)
QUALIFY rank <= 10
