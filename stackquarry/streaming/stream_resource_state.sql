SELECT program, name, resource_type, change_id, committed_at, count(*) OVER (PARTITION BY program, name) AS n_changes
FROM v_changes
QUALIFY row_number() OVER (PARTITION BY program, name ORDER BY committed_at DESC, change_id DESC) = 1
    AND change_type <> 'remove'
