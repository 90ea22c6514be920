WITH RECURSIVE cells AS MATERIALIZED (
    SELECT segment, customer_id, week_start, net
    FROM (
        -- include: ../customer_weeks.sql
    )
    JOIN dim_customer USING (customer_id)
    WHERE segment IS NOT NULL AND net > 0
),
fits AS (
    SELECT DISTINCT 0 AS iteration, segment, week_start, CAST(1 AS DOUBLE) AS week_index FROM cells
    UNION ALL
    SELECT iteration + 1, segment, week_start, sum(net) / sum(size)
    FROM (
        SELECT *, sum(net) OVER customer / sum(week_index) OVER customer AS size
        FROM fits JOIN cells USING (segment, week_start)
        WHERE iteration < 20
        WINDOW customer AS (PARTITION BY customer_id)
    )
    GROUP BY iteration, segment, week_start
)
SELECT segment, week_start, count(*) AS customers, CAST(sum(net) AS DECIMAL(22, 2)) AS net,
       week_index / avg(week_index) OVER (PARTITION BY segment) AS week_index
FROM fits JOIN cells USING (segment, week_start)
WHERE iteration = 20
GROUP BY segment, week_start, fits.week_index
