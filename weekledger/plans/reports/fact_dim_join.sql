SELECT CAST(year(date) AS INTEGER) AS year, segment, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(cost) AS DECIMAL(22, 2)) AS cost,
       CAST(sum(datacost) AS DECIMAL(22, 2)) AS datacost
FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
GROUP BY 1, 2
