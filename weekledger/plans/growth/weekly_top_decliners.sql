WITH weeks AS (
    SELECT segment, CAST(strftime(date, '%U') AS INTEGER) AS raw_week, customer_id, customer_name,
           CAST(coalesce(sum(revenue) FILTER (year(date) = 2017), 0) AS DECIMAL(22, 2)) AS net_2017,
           CAST(coalesce(sum(revenue) FILTER (year(date) = 2018), 0) AS DECIMAL(22, 2)) AS net_2018,
           CAST(net_2017 - net_2018 AS DECIMAL(22, 2)) AS decline
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
    WHERE segment IS NOT NULL AND raw_week BETWEEN 1 AND 37
    GROUP BY 1, 2, 3, 4
)
SELECT segment, raw_week, CAST(row_number() OVER (same_week ORDER BY decline DESC, customer_id) AS INTEGER) AS position,
       customer_id, customer_name, net_2017, net_2018, decline, decline / sum(decline) OVER same_week AS decline_share
FROM weeks
WHERE decline > 0
WINDOW same_week AS (PARTITION BY segment, raw_week)
QUALIFY position <= 10
