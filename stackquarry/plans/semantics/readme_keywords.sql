WITH counts AS (
    SELECT repository, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (
        SELECT repository, lower(unnest(regexp_extract_all(content, '[\p{L}\p{Nd}]+'))) AS token
        FROM v_files WHERE NOT vendored AND lower(file_name) IN ('readme', 'readme.md')
    )
    GROUP BY repository, token
)
SELECT repository, row_number() OVER (PARTITION BY repository ORDER BY round(score, 9) DESC, token)::INT AS rank,
       token, tf, df, score
FROM (SELECT *, tf * ln((SELECT count(DISTINCT repository) FROM counts) / df) AS score FROM counts)
QUALIFY rank <= 5
