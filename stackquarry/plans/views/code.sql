-- The repositories' own code files.
SELECT path, repository, language, content FROM v_files WHERE NOT vendored AND language IS NOT NULL
