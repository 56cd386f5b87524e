SELECT solution, language, n FROM v_solution_languages
