SELECT program, name, resource_type, solution, provider, shared_type,
       CASE WHEN resource_type IS NULL THEN 'untyped' WHEN shared_type IS NULL THEN 'unmapped' ELSE 'mapped' END
           AS status
FROM v_nodes
