SELECT listing, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(DISTINCT hit_id) AS n_hits, count(DISTINCT repository) AS n_repositories,
       count(*) FILTER (turn = 1) AS n_new
FROM (SELECT *, row_number() OVER (PARTITION BY listing, repository ORDER BY fetched_at) AS turn FROM search_hits)
GROUP BY listing, hour_start
