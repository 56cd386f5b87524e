SELECT keyword, count(path) AS n_files, count(DISTINCT repository) AS n_repositories
FROM (SELECT DISTINCT label AS keyword FROM scan_rules WHERE rule_set = 'keyword')
LEFT JOIN v_code ON contains(content, keyword)
GROUP BY keyword
