-- The items of every readable list cell of the catalog.
WITH cells AS (
    SELECT unnest([licenses, programs]) AS cell FROM repositories
    UNION SELECT unnest([testing, tests]) FROM programs
    UNION SELECT unnest([techniques, keywords]) FROM testing_files
), syntax AS (
    SELECT $$"(?:[^"\\\x00-\x1f]|\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4})*"|$$
        || $$'(?:[^'\\\x00-\x1f]|\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4})*'$$ AS item
)
SELECT cell,
       [('"' || quoted[2:-2].replace('\\', '\u005c').replace('\''', '''').replace('\"', '"')
                            .replace('"', '\"') || '"') ->> '$'
        FOR quoted IN regexp_extract_all(cell, item)] AS items
FROM cells, syntax
WHERE regexp_full_match(cell, '\s*\[\s*((' || item || ')\s*(,\s*(' || item || ')\s*)*)?\]\s*')
