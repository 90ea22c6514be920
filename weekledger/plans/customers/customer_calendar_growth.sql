WITH active AS (
    -- include: ../customer_weeks.sql
),
weeks AS (
    SELECT customer_id, week_start, coalesce(net, 0) AS net
    FROM (
        SELECT customer_id,
               CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
        FROM active
        GROUP BY customer_id
    )
    LEFT JOIN active USING (customer_id, week_start)
),
compared AS (
    SELECT w.*, p.net AS net_previous, y.net AS net_year_ago,
           count(*) FILTER ((w.net < p.net) IS NOT TRUE) OVER (PARTITION BY w.customer_id ORDER BY w.week_start) AS run
    FROM weeks w
    LEFT JOIN weeks p ON p.customer_id = w.customer_id AND p.week_start = w.week_start - 7
    LEFT JOIN weeks y ON y.customer_id = w.customer_id AND y.week_start = w.week_start - 364
)
SELECT * EXCLUDE (run),
       100 * (net - net_previous) / nullif(net_previous, 0) AS week_growth_pct,
       100 * (net - net_year_ago) / nullif(net_year_ago, 0) AS year_growth_pct,
       CAST(row_number() OVER (PARTITION BY customer_id, run ORDER BY week_start) - 1 AS INTEGER) AS falling_weeks
FROM compared
