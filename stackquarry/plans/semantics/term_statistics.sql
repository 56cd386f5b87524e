WITH documents AS (
    SELECT *, row_number() OVER () AS document
    FROM (
        SELECT 'repositories' AS corpus, description AS text FROM v_repositories
        UNION ALL SELECT 'programs', description FROM v_programs
        UNION ALL SELECT 'scenarios', prompt FROM scenarios
        UNION ALL SELECT 'template_edits', request FROM template_edits
    )
)
SELECT corpus, token, count(*) AS n, count(DISTINCT document) AS n_documents,
       n / sum(n) OVER (PARTITION BY corpus) AS share
FROM (SELECT corpus, document, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS token FROM documents)
GROUP BY corpus, token
