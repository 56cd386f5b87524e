SELECT solution, language, count(*) AS n_programs, sum(n_files)::BIGINT AS n_files, sum(n_lines)::BIGINT AS n_lines,
       sum(n_comment_lines)::BIGINT AS n_comment_lines, median(n_lines::DOUBLE) AS median_lines
FROM v_program_lines JOIN (SELECT id AS program, min(solution) AS solution FROM v_programs GROUP BY id) USING (program)
WHERE solution IS NOT NULL
GROUP BY solution, language
