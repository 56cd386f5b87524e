-- The files and lines of each catalog program and language.
SELECT program, language, count(*) AS n_files, sum(len(lines))::BIGINT AS n_lines,
       sum(len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*(//|#)')]))::BIGINT AS n_comment_lines
FROM (
    SELECT path, language, [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\s\v]')] AS lines
    FROM v_code WHERE content IS NOT NULL
)
JOIN v_owners USING (path)
GROUP BY ALL
