SELECT date, count(*) AS row_count, CAST(sum(revenue) AS DECIMAL(22, 2)) AS net_revenue
FROM (
    -- include: ../compared_facts.sql
)
WHERE segment = 'Segment A'
GROUP BY date
