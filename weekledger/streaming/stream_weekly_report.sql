WITH week_cents AS (
    SELECT segment, CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week,
           sum(CAST(revenue * 100 AS BIGINT)) AS net,
           net + sum(CAST(cost * 100 AS BIGINT)) + sum(CAST(datacost * 100 AS BIGINT)) AS gross
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
    WHERE segment IS NOT NULL AND date BETWEEN '2017-01-01' AND '2018-09-23'
    GROUP BY 1, 2, 3
)
SELECT segment, year, raw_week,
       CAST(round(gross / 100) AS BIGINT) AS gross_revenue,
       CAST(round(net / 100) AS BIGINT) AS net_revenue,
       CAST(round(100 * net / nullif(gross, 0)) AS BIGINT) AS margin_percentage,
       CAST(round(100 * (gross - lag(gross) OVER w) / nullif(lag(gross) OVER w, 0)) AS BIGINT)
           AS gross_percentage_period_over_period_growth,
       CAST(round(100 * (net - lag(net) OVER w) / nullif(lag(net) OVER w, 0)) AS BIGINT)
           AS net_percentage_period_over_period_growth
FROM week_cents
WINDOW w AS (PARTITION BY segment, year ORDER BY raw_week)
