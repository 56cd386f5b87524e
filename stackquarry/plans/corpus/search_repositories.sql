SELECT split_part(file_name, '.', 1) AS listing, repository, count(*) AS n_files, sum(size)::BIGINT AS total_size,
       min(path) AS first_path
FROM v_files
WHERE solution IS NOT NULL AND size >= 0
GROUP BY ALL
