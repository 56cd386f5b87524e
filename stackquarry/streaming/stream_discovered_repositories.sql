SELECT listing, repository, count(DISTINCT hit_id) AS n_hits, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen,
       last(url ORDER BY fetched_at, hit_id) AS url, last(forks ORDER BY fetched_at, hit_id) AS forks
FROM search_hits
GROUP BY listing, repository
