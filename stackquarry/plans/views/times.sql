-- The UTC time of every readable time cell of the catalog.
WITH cells AS (SELECT DISTINCT unnest([created, updated, pushed]) AS cell FROM repositories),
parts AS (
    SELECT cell, regexp_extract(cell, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes']) AS zone
    FROM cells
    WHERE regexp_full_match(cell,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?)?')
      AND cell NOT LIKE '0000%'
)
SELECT cell,
       try_cast(regexp_replace(cell, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
       - to_minutes(
           coalesce(try_cast(zone.sign || zone.hours AS INT) * 60 + try_cast(zone.sign || zone.minutes AS INT), 0)
       ) AS utc
FROM parts
