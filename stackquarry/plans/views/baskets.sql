-- The shared types of each program.
SELECT DISTINCT program, shared_type FROM program_resources JOIN resource_aliases USING (resource_type)
