-- Each resource once, with the shared names of its type.
SELECT * FROM (SELECT DISTINCT * FROM program_resources) LEFT JOIN resource_aliases USING (resource_type)
