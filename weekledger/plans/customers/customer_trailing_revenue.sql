WITH days AS (
    SELECT customer_id, date, CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS net,
           net + coalesce(sum(cost), 0) + coalesce(sum(datacost), 0) AS gross, list(DISTINCT campaign_id) AS campaigns
    FROM fact_date_customer_campaign
    WHERE customer_id IS NOT NULL AND date BETWEEN '2016-01-01' AND '2018-09-23'
    GROUP BY 1, 2
)
SELECT customer_id, date, net,
       CAST(sum(net) OVER one_week AS DECIMAL(22, 2)) AS net_7d,
       CAST(sum(net) OVER four_weeks AS DECIMAL(22, 2)) AS net_28d,
       CAST(sum(gross) OVER four_weeks AS DECIMAL(22, 2)) AS gross_28d,
       100 * net_28d / nullif(gross_28d, 0) AS margin_28d,
       len(list_distinct(flatten(list(campaigns) OVER four_weeks))) AS campaigns_28d
FROM days
WINDOW one_week AS (PARTITION BY customer_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (PARTITION BY customer_id ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)
