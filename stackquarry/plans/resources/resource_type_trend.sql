WITH changes AS (
    SELECT shared_type, program, change_type,
           year(timezone('UTC', committed_at)) || 'Q' || quarter(timezone('UTC', committed_at)) AS period,
           row_number() OVER (PARTITION BY shared_type, program, change_type ORDER BY committed_at) AS turn
    FROM v_changes JOIN resource_aliases USING (resource_type)
)
SELECT shared_type, period, count(*) FILTER (change_type = 'add') AS n_added,
       count(*) FILTER (change_type = 'modify') AS n_modified, count(*) FILTER (change_type = 'remove') AS n_removed,
       count(*) FILTER (change_type = 'add' AND turn = 1) AS n_adopters,
       sum(n_adopters) OVER (PARTITION BY shared_type ORDER BY period)::BIGINT AS cumulative_adopters
FROM changes
GROUP BY shared_type, period
