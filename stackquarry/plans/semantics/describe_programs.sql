WITH lines AS (
    SELECT *, text <> '' AND NOT starts_with(text, '#') AS is_prose
    FROM (
        SELECT repository, path, generate_subscripts(string_split(content, chr(10)), 1) AS number,
               trim(unnest(string_split(content, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS text
        FROM v_files WHERE NOT vendored AND lower(file_name) IN ('readme', 'readme.md')
    )
), passages AS (
    SELECT *, [lower(token) FOR token IN regexp_extract_all(text, '[\p{L}\p{Nd}]+')] AS tokens
    FROM (
        SELECT repository, path, position, string_agg(text, ' ' ORDER BY number) AS text
        FROM (SELECT *, count(*) FILTER (NOT is_prose) OVER (PARTITION BY path ORDER BY number) AS position FROM lines)
        WHERE is_prose
        GROUP BY ALL
    )
), weights AS (
    SELECT repository, path, position, text, term,
           ln(((SELECT count(*) FROM passages) + 1) / (count(*) OVER (PARTITION BY term) + 0.5)) * count(*) * 2.2
           / (count(*) + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(tokens)) FROM passages))) AS weight
    FROM (SELECT * EXCLUDE (tokens), len(tokens) AS size, unnest(tokens) AS term FROM passages)
    GROUP BY repository, path, position, text, size, term
), listed AS (
    SELECT id AS program, min(repository) AS repository,
           min(description) FILTER (len(regexp_extract_all(description, '[^\s\v]+')) >= 3) AS own
    FROM v_programs WHERE id IS NOT NULL GROUP BY id
), best AS (
    SELECT program, path, text, sum(weight) AS score
    FROM (
        SELECT DISTINCT program, lower(unnest(regexp_extract_all(shared_type, '[\p{L}\p{Nd}]+'))) AS term FROM v_baskets
    )
    JOIN listed USING (program)
    JOIN weights USING (repository, term)
    WHERE own IS NULL
    GROUP BY program, path, position, text
    QUALIFY row_number() OVER (PARTITION BY program ORDER BY round(score, 9) DESC, path, position) = 1
), requests AS (
    SELECT program, list(replace(shared_type, '_', ' ') ORDER BY shared_type) AS names,
           'Set up ' || concat_ws(' and ', nullif(array_to_string(names[:-2], ', '), ''), names[-1]) || ' resources.'
           AS synthetic
    FROM v_baskets GROUP BY program
)
SELECT program, CASE WHEN own IS NOT NULL THEN 'own' WHEN text IS NOT NULL THEN 'readme' END AS origin,
       coalesce(own, text) AS description, path, score, synthetic
FROM listed LEFT JOIN best USING (program) LEFT JOIN requests USING (program)
