-- Both years' totals of every customer with a segment.
SELECT segment, customer_id, min(year) AS first_year, max(year) AS last_year,
       sum(if(year = 2017, row_net, 0)) AS old, sum(if(year = 2017, row_gross, 0)) AS old_gross,
       sum(if(year = 2018, row_net, 0)) AS new, sum(if(year = 2018, row_gross, 0)) AS new_gross
FROM (
    -- include: ../compared_facts.sql
)
WHERE segment IS NOT NULL
GROUP BY 1, 2
