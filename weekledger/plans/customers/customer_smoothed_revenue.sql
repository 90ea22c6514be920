WITH RECURSIVE weeks AS MATERIALIZED (
    -- include: ../customer_weeks.sql
),
steps AS (
    SELECT customer_id, min(week_start) AS week_start, 1 AS weeks, CAST(arg_min(net, week_start) AS DOUBLE) AS level,
           CAST(0 AS DOUBLE) AS trend, CAST(0 AS DOUBLE) AS error
    FROM weeks
    GROUP BY customer_id
    UNION ALL
    SELECT customer_id, week_start + 7, weeks + 1, new_level, 0.1 * (new_level - level) + 0.81 * trend,
           error + abs(x - expected)
    FROM (
        SELECT s.*, CAST(coalesce(net, 0) AS DOUBLE) AS x, level + 0.9 * trend AS expected,
               0.3 * x + 0.7 * expected AS new_level
        FROM steps s LEFT JOIN weeks w ON w.customer_id = s.customer_id AND w.week_start = s.week_start + 7
        WHERE s.week_start < '2018-09-16'
    )
)
SELECT customer_id, weeks, level, trend, level + 0.9 * trend AS next_week, error / nullif(weeks - 1, 0) AS mean_error
FROM steps
WHERE week_start = '2018-09-16'
