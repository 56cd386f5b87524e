WITH RECURSIVE additions AS (
    SELECT shared_type, strftime(timezone('UTC', committed_at), '%Y-%m') AS month
    FROM v_changes JOIN resource_aliases USING (resource_type)
    WHERE change_type = 'add'
), cells AS (
    SELECT shared_type, month, row_number() OVER so_far AS stop,
           sum(coalesce(n, 0)) OVER so_far AS hits, sum(total) OVER so_far AS trials
    FROM (SELECT * FROM (SELECT DISTINCT shared_type FROM additions),
                        (SELECT month, count(*) AS total FROM additions GROUP BY month))
    LEFT JOIN (SELECT shared_type, month, count(*) AS n FROM additions GROUP BY ALL) USING (shared_type, month)
    WINDOW so_far AS (PARTITION BY shared_type ORDER BY month)
), stretches AS MATERIALIZED (
    SELECT shared_type, a.stop AS start, b.stop, a.month AS first_month, b.month AS last_month,
           (b.hits - a.earlier_hits)::BIGINT AS n, (b.trials - a.earlier_trials)::BIGINT AS total,
           round(-20000 * (n * ln(greatest(n, 1) / total) + (total - n) * ln(greatest(total - n, 1) / total)))::BIGINT
           + round(20000 * ln((SELECT greatest(count(*), 1) FROM additions)))::BIGINT AS cost
    FROM (SELECT *, lag(hits, 1, 0) OVER months AS earlier_hits, lag(trials, 1, 0) OVER months AS earlier_trials
          FROM cells WINDOW months AS (PARTITION BY shared_type ORDER BY month)) a
    JOIN cells b USING (shared_type)
    WHERE a.stop <= b.stop
), cheapest(shared_type, stop, costs, start) AS (
    SELECT DISTINCT shared_type, 0::BIGINT, [0::BIGINT], 0::BIGINT FROM additions
    UNION ALL
    SELECT s.shared_type, s.stop, list_append(costs, min(costs[s.start] + cost)),
           min((costs[s.start] + cost, s.start))[2]
    FROM cheapest c JOIN stretches s ON s.shared_type = c.shared_type AND s.stop = c.stop + 1
    GROUP BY s.shared_type, s.stop, costs
), chosen(shared_type, start, stop) AS (
    SELECT shared_type, arg_max(start, stop), max(stop) FROM cheapest GROUP BY shared_type
    UNION ALL
    SELECT c.shared_type, c.start, c.stop
    FROM chosen JOIN cheapest c ON c.shared_type = chosen.shared_type AND c.stop = chosen.start - 1
)
SELECT shared_type, (row_number() OVER in_time)::INT AS stretch, first_month, last_month, n AS n_added,
       n / total AS share, share - lag(n / total) OVER in_time AS shift
FROM chosen JOIN stretches USING (shared_type, start, stop)
WINDOW in_time AS (PARTITION BY shared_type ORDER BY start)
