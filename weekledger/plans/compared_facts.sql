-- The facts of listed customers from 1 January to 23 September of 2017 and of 2018.
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week,
       coalesce(revenue, 0) AS row_net,
       coalesce(revenue, 0) + coalesce(cost, 0) + coalesce(datacost, 0) AS row_gross
FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
WHERE date BETWEEN '2017-01-01' AND '2017-09-23' OR date BETWEEN '2018-01-01' AND '2018-09-23'
