SELECT p.id AS program, p.repository, p.solution, p.language AS program_language, r.name AS repository_name, r.forks,
       t.file AS test_file, t.language AS test_language, r.id IS NOT NULL AS has_repository
FROM (SELECT DISTINCT id, repository, solution, language FROM v_programs) p
LEFT JOIN (SELECT DISTINCT id, name, forks FROM v_repositories) r ON r.id = p.repository
LEFT JOIN (SELECT DISTINCT file, language, program FROM v_testing_files) t ON t.program = p.id
