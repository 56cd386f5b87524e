WITH sizes AS (
    SELECT request_id, language, arg_max(lines_added + lines_removed, edit_id) AS size FROM v_line_changes GROUP BY ALL
)
SELECT a.language AS language_a, b.language AS language_b, count(*) AS n_requests,
       avg(a.size) AS mean_size_a, avg(b.size) AS mean_size_b,
       count(*) FILTER (a.size < b.size) AS n_a_smaller, count(*) FILTER (b.size < a.size) AS n_b_smaller,
       if(count(DISTINCT a.size) > 1 AND count(DISTINCT b.size) > 1, corr(a.size, b.size), NULL) AS correlation
FROM sizes a JOIN sizes b ON a.request_id = b.request_id AND a.language < b.language
GROUP BY language_a, language_b
