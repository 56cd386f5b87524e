SELECT path, program, directory, substr(path, length(directory) + 2) AS relative_path
FROM v_files LEFT JOIN v_owners USING (path)
WHERE NOT vendored
