SELECT segment, CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week,
       count(*) AS row_count,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(coalesce(revenue, 0) + coalesce(cost, 0) + coalesce(datacost, 0)) AS DECIMAL(22, 2)) AS gross_revenue
FROM (
    -- include: ../plans/maintenance/fact_corrections_merge.sql
)
JOIN dim_customer USING (customer_id)
WHERE segment IS NOT NULL
  AND (date BETWEEN '2017-01-01' AND '2017-09-23' OR date BETWEEN '2018-01-01' AND '2018-09-23')
GROUP BY 1, 2, 3
