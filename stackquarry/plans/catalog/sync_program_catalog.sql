SELECT coalesce(s.id, f.path) AS id, coalesce(f.repository, s.repository) AS repository,
       CASE WHEN s.id = f.path THEN 'kept' WHEN s.id IS NULL THEN 'added'
            WHEN s.repository IN (SELECT repository FROM source_files) THEN 'removed' ELSE 'unchecked' END AS status
FROM (SELECT id, min(repository) AS repository FROM v_programs WHERE id IS NOT NULL GROUP BY id) s
FULL JOIN (SELECT path, repository FROM v_files WHERE solution IS NOT NULL AND NOT vendored) f ON s.id = f.path
