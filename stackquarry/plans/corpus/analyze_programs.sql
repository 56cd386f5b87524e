SELECT id, repository, directory, solution, language, name, description, runtime FROM v_found_programs
