WITH counts AS (
    SELECT unnest(['unlicensed_repositories', 'redistributable_repositories', 'undescribed_repositories']) AS metric,
           unnest([count(*) FILTER (coalesce(licenses, '[]') = '[]'), count(*) FILTER (redistributable),
                   count(*) FILTER (description IS NULL)]) AS n,
           count(*) AS total
    FROM v_repositories
    UNION ALL
    SELECT unnest(['tested_programs', 'undescribed_programs', 'redistributable_programs']),
           unnest([count(*) FILTER (has_tests), count(*) FILTER (description IS NULL), count(r.repository)]),
           count(*)
    FROM v_programs p LEFT JOIN v_redistributable r ON r.repository = p.repository
)
SELECT *, n / nullif(total, 0) * 100 AS pct FROM counts
