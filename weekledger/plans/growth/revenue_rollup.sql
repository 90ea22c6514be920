WITH facts AS (
    SELECT f.customer_id, segment, channel, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS month,
           coalesce(revenue, 0) AS net, net + coalesce(cost, 0) + coalesce(datacost, 0) AS gross
    FROM fact_date_customer_campaign f
    JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_campaign USING (campaign_id)
    WHERE date BETWEEN '2016-01-01' AND '2018-09-23'
)
SELECT grouping(segment) = 0 AS by_segment, segment, grouping(channel) = 0 AS by_channel, channel,
       coalesce(month, year, 'all') AS period,
       CAST(sum(net) AS DECIMAL(22, 2)) AS net_revenue, CAST(sum(gross) AS DECIMAL(22, 2)) AS gross_revenue,
       100 * sum(net) / nullif(sum(gross), 0) AS margin_pct, count(DISTINCT customer_id) AS customers
FROM facts
GROUP BY CUBE (segment, channel), ROLLUP (year, month)
HAVING count(*) > 0
