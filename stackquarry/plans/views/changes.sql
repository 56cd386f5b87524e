-- Each change with a time and a known kind once.
SELECT DISTINCT * FROM resource_changes WHERE committed_at IS NOT NULL AND change_type IN ('add', 'modify', 'remove')
