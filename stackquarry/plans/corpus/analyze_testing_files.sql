SELECT t.path AS file, t.language, techniques, keywords, p.path AS program
FROM v_found_tests t
LEFT JOIN (SELECT path, folder FROM v_files WHERE solution IS NOT NULL) p ON starts_with(t.path, p.folder)
QUALIFY row_number() OVER (PARTITION BY t.path ORDER BY length(p.folder) DESC, p.path) = 1
