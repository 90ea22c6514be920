SELECT customer_id, CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week,
       count(*) AS row_count, min(date) AS first_date,
       -- include: ../amount_sums.sql
FROM fact_date_customer_campaign
WHERE date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2, 3
