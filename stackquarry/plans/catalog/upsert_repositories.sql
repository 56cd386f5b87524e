WITH target AS (
    SELECT id, url, timezone('UTC', utc) AS updated, forks
    FROM v_repositories r LEFT JOIN v_times ON r.updated = cell
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY utc DESC NULLS LAST, forks DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
), winners AS (
    SELECT h.repository AS id, h.url, h.updated, h.forks, if(t.id IS NULL, 'inserted', 'updated') AS outcome
    FROM v_latest_hits h LEFT JOIN target t ON t.id = h.repository
    WHERE t.id IS NULL OR (h.updated IS NOT NULL AND (t.updated IS NULL OR t.updated < h.updated))
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN winners USING (id)
