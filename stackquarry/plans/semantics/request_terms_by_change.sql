WITH edits AS (
    SELECT edit_id, request,
           CASE WHEN lines_added > 0 AND lines_removed > 0 THEN 'modification' WHEN lines_added > 0 THEN 'addition'
                WHEN lines_removed > 0 THEN 'removal' ELSE 'none' END AS change_kind,
           count(*) OVER (PARTITION BY change_kind) / count(*) OVER () AS kind_share
    FROM v_line_changes WHERE request IS NOT NULL
)
SELECT token, change_kind, count(DISTINCT edit_id) AS n_edits,
       sum(n_edits) OVER (PARTITION BY token)::BIGINT AS n_token,
       n_edits / n_token / kind_share AS lift
FROM (SELECT *, lower(unnest(regexp_extract_all(request, '[\p{L}\p{Nd}]+'))) AS token FROM edits)
GROUP BY token, change_kind, kind_share
QUALIFY n_token >= 5
