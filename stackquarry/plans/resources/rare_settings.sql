WITH entries AS (
    SELECT DISTINCT program, name, setting.prop AS prop, setting.val AS val, shared_type
    FROM (SELECT *, unnest(settings) AS setting FROM v_nodes)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY shared_type, prop, val) AS n_value,
           count(*) OVER (PARTITION BY shared_type, prop) AS n_group
    FROM entries WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, n_value / n_group AS share
FROM counted
QUALIFY max(n_value) OVER (PARTITION BY shared_type, prop) * 5 >= n_group AND n_value * 20 <= n_group
