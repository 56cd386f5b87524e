-- The licenses of each downloaded repository.
WITH texts AS (
    SELECT repository, path, regexp_replace(lower(content), '[\s\v]+', ' ', 'g') AS text
    FROM v_files WHERE NOT vendored
        AND regexp_matches(file_name, '^([lL][iI][cC][eE][nN][sScC][eE]|[cC][oO][pP][yY][iI][nN][gG])')
), verdicts AS (
    SELECT repository, path, coalesce(label, 'Other') AS label, allowed IS TRUE AS allowed
    FROM texts
    LEFT JOIN scan_rules
        ON rule_set = 'license' AND text IS NOT NULL
            AND len([term FOR term IN terms IF contains(text, term)]) = len(terms)
)
SELECT repository, count(DISTINCT path) AS n_license_files, list_sort(list_distinct(list(label))) AS licenses,
       coalesce(bool_and(allowed), false) AS redistributable
FROM (SELECT DISTINCT repository FROM source_files) LEFT JOIN verdicts USING (repository)
GROUP BY repository
