SELECT row_number() OVER (
           ORDER BY id, repository, directory, solution, language, name, description, runtime, testing, tests
       )::INT - 1 AS position,
       id, repository, directory, solution, language, name, description, runtime, testing, tests
FROM v_programs
QUALIFY position < 3
