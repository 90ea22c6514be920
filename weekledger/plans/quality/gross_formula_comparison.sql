SELECT segment, year, raw_week,
       CAST(sum(revenue) + sum(cost) + sum(datacost) AS DECIMAL(22, 2)) AS gross_reported,
       CAST(sum(revenue + cost + datacost) AS DECIMAL(22, 2)) AS gross_complete_rows,
       CAST(sum(row_gross) AS DECIMAL(22, 2)) AS gross_nulls_as_zero,
       CAST(sum(revenue) - sum(cost) - sum(datacost) AS DECIMAL(22, 2)) AS revenue_less_costs,
       count(*) - count(revenue + cost + datacost) AS incomplete_rows
FROM (
    -- include: ../compared_facts.sql
)
WHERE segment IS NOT NULL
GROUP BY 1, 2, 3
