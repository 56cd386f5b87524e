-- The hit of each repository that was fetched last.
SELECT * FROM search_hits QUALIFY row_number() OVER (PARTITION BY repository ORDER BY fetched_at DESC, hit_id DESC) = 1
