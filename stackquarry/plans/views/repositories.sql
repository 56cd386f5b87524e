-- Repositories with missing cells as null.
SELECT id, downloaded, redistributable, fork, forks, archive,
       CASE WHEN NOT list_contains(markers,
           COLUMNS('^(url|name|description|licenses|created|updated|pushed|programs)$'))
            THEN COLUMNS('^(url|name|description|licenses|created|updated|pushed|programs)$') END
FROM repositories, v_missing
