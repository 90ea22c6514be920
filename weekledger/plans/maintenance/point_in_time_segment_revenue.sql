WITH facts AS (
    -- include: ../compared_facts.sql
),
periods AS (
    -- include: segment_history.sql
),
assigned AS (
    SELECT year, raw_week, row_net, row_gross, f.segment AS listed_segment,
           CASE WHEN p.customer_id IS NULL THEN f.segment ELSE p.segment END AS segment
    FROM facts f
    LEFT JOIN periods p
        ON p.customer_id = f.customer_id AND date >= valid_from AND date < coalesce(valid_to, DATE '9999-12-31')
)
SELECT segment, year, raw_week, count(*) AS row_count,
       CAST(sum(row_net) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(row_gross) AS DECIMAL(22, 2)) AS gross_revenue,
       CAST(sum(if(segment IS DISTINCT FROM listed_segment, row_net, 0)) AS DECIMAL(22, 2)) AS moved_net
FROM assigned
WHERE segment IS NOT NULL
GROUP BY 1, 2, 3
