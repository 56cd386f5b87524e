WITH capped AS (
    SELECT least(count(*), 20)::DOUBLE AS value FROM programs WHERE repository IS NOT NULL GROUP BY repository
), span AS (
    SELECT if(min(value) = max(value), 0.5, 0) AS margin, coalesce(min(value), 0) - margin AS a,
           coalesce(max(value), 1) + margin AS b
    FROM capped
), bins AS (
    SELECT bin, bin * ((b - a) / 20) + a AS lo, if(bin = 19, b, (bin + 1) * ((b - a) / 20) + a) AS hi
    FROM (SELECT a, b, unnest(range(20))::INT AS bin FROM span)
)
SELECT bin, lo, hi, count(value) AS n FROM bins LEFT JOIN capped ON value >= lo AND (value < hi OR bin = 19)
GROUP BY ALL
