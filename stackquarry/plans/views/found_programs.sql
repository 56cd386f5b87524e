-- What the project files of the checkout say about their programs.
WITH projects AS (
    SELECT *, if(json_valid(content), content, '{}') AS document FROM v_files
    WHERE solution IS NOT NULL AND NOT vendored
), fields AS (
    SELECT path, repository, folder, solution,
           CASE WHEN solution = 'Pulumi' THEN [
               nullif(regexp_extract(content, '(?m)^' || pattern, 1)
                          .regexp_replace('^[\s\v]+|[\s\v]+$', '', 'g')
                          .regexp_replace('^"(.*)"$|^''(.*)''$', '\1\2'), '')
               FOR pattern IN ['name:(.*)', 'description:(.*)', 'runtime:(.*)', 'runtime:.*(?:\n[ \t]+name:(.*))?']
           ] ELSE [
               if(json_type(document, '$.' || member) = 'VARCHAR',
                   nullif(json_extract_string(document, '$.' || member), ''), NULL)
               FOR member IN ['name', 'description', 'app']
           ] END AS found,
           coalesce(found[3], found[4]) AS runtime
    FROM projects
)
SELECT path AS id, repository, folder[:-2] AS directory, solution, arg_min(label, rule_id) AS language,
       found[1] AS name, found[2] AS description, runtime
FROM fields
LEFT JOIN scan_rules
    ON rule_set = 'runtime' AND runtime IS NOT NULL
        AND len([term FOR term IN terms IF contains(runtime, term)]) = len(terms)
GROUP BY ALL
