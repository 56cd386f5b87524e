WITH texts AS (
    SELECT edit_id, template_format, language, unnest([initial_text, expected_text]) AS text, unnest([-1, 1]) AS sign
    FROM template_edits WHERE initial_text IS NOT NULL AND expected_text IS NOT NULL
), declared AS (
    SELECT *, unnest(CASE language
        WHEN 'yaml' THEN regexp_extract_all(text, '(?m)^[ \t]+[tT]ype:[ \t]*["'']?([^\s"'']+)', 1)
        WHEN 'hcl' THEN regexp_extract_all(text, '(?m)^[ \t]*resource[ \t]+"([^"\n]+)"', 1)
        ELSE [
            lower(replace(called, '.New', '.'))
            FOR called IN regexp_replace(text, '(?m)^[ \t]*(//|#).*', '', 'g').regexp_extract_all('(\w+\.\w+)\(', 1)
        ]
    END) AS spelling
    FROM texts
), spellings AS (
    SELECT spelling, min(shared_type) AS shared_type
    FROM (SELECT shared_type, unnest([resource_type, call_name]) AS spelling FROM resource_aliases) GROUP BY spelling
)
SELECT template_format, shared_type, count(*) AS n_edits, count(*) FILTER (growth > 0) AS n_adding,
       count(*) FILTER (growth < 0) AS n_removing
FROM (
    SELECT edit_id, template_format, shared_type, sum(sign) AS growth
    FROM declared JOIN spellings USING (spelling) GROUP BY ALL
)
GROUP BY ALL
