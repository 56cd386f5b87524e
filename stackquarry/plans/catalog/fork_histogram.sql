WITH capped AS (
    SELECT least(forks, quantile_cont(forks::DOUBLE, 0.99::DOUBLE) OVER ()) AS value FROM repositories
    WHERE forks IS NOT NULL
), span AS (
    SELECT if(min(value) = max(value), 0.5, 0) AS margin, coalesce(min(value), 0) - margin AS a,
           coalesce(max(value), 1) + margin AS b
    FROM capped
), bins AS (
    SELECT bin, bin * ((b - a) / 50) + a AS lo, if(bin = 49, b, (bin + 1) * ((b - a) / 50) + a) AS hi
    FROM (SELECT a, b, unnest(range(50))::INT AS bin FROM span)
)
SELECT bin, lo, hi, count(value) AS n FROM bins LEFT JOIN capped ON value >= lo AND (value < hi OR bin = 49)
GROUP BY ALL
