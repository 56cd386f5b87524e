WITH members AS (
    SELECT DISTINCT provider, repository, program, shared_type AS item FROM v_nodes WHERE provider IS NOT NULL
), pairs AS (
    SELECT provider, repository, program, a.item || ',' || b.item AS itemset, b.item AS last_item
    FROM members a JOIN members b USING (provider, repository, program) WHERE a.item < b.item
), patterns AS (
    SELECT provider, repository, program, itemset FROM pairs
    UNION ALL
    SELECT provider, repository, program, itemset || ',' || item
    FROM pairs JOIN members USING (provider, repository, program) WHERE last_item < item
)
SELECT provider,
       row_number() OVER (PARTITION BY provider ORDER BY n_repositories DESC, n_programs DESC, itemset)::INT AS rank,
       itemset, n_repositories, n_programs
FROM (
    SELECT provider, itemset, count(DISTINCT repository) AS n_repositories, count(DISTINCT program) AS n_programs
    FROM patterns GROUP BY ALL
)
QUALIFY rank <= 20
