-- Each customer's revenue in the Sunday-to-Saturday weeks from 3 January 2016 to 22 September 2018.
SELECT customer_id, date - CAST(dayofweek(date) AS INTEGER) AS week_start,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS net
FROM fact_date_customer_campaign
WHERE customer_id IS NOT NULL AND date BETWEEN '2016-01-03' AND '2018-09-22'
GROUP BY 1, 2
