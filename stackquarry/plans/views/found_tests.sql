-- The code files that show a testing technique.
WITH found AS (
    SELECT path, repository, language, list_sort(list_distinct(list(label))) AS keywords
    FROM v_code LEFT JOIN scan_rules ON rule_set = 'keyword' AND contains(content, label)
    WHERE content IS NOT NULL
    GROUP BY ALL
)
SELECT path, repository, language, keywords, list_sort(list(DISTINCT label)) AS techniques
FROM found JOIN scan_rules ON rule_set = 'technique' AND list_has_all(keywords, terms)
    AND list_count(terms) = len(terms)
GROUP BY ALL
