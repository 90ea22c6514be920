WITH facts AS (
    SELECT segment, customer_id, date, coalesce(revenue, 0) AS net
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
    WHERE segment IS NOT NULL
),
current_weeks AS (
    SELECT segment, customer_id, CAST(strftime(date, '%U') AS INTEGER) AS raw_week, sum(net) AS new
    FROM facts
    WHERE date BETWEEN '2018-01-01' AND '2018-09-23'
    GROUP BY 1, 2, 3
),
prior_weeks AS (
    SELECT segment, customer_id, CAST(strftime(date + 364, '%U') AS INTEGER) AS raw_week, sum(net) AS old
    FROM facts
    WHERE date + 364 BETWEEN '2018-01-01' AND '2018-09-23'
    GROUP BY 1, 2, 3
)
SELECT segment, raw_week,
       CAST(coalesce(sum(new), 0) AS DECIMAL(22, 2)) AS net,
       CAST(coalesce(sum(old), 0) AS DECIMAL(22, 2)) AS net_prior,
       100 * CAST(net - net_prior AS DOUBLE) / nullif(net_prior, 0) AS growth_pct,
       count(new + old) AS same_customers,
       CAST(coalesce(sum(new) FILTER (old IS NOT NULL), 0) AS DECIMAL(22, 2)) AS same_net,
       CAST(coalesce(sum(old) FILTER (new IS NOT NULL), 0) AS DECIMAL(22, 2)) AS same_net_prior,
       100 * CAST(same_net - same_net_prior AS DOUBLE) / nullif(same_net_prior, 0) AS same_growth_pct
FROM current_weeks FULL JOIN prior_weeks USING (segment, customer_id, raw_week)
GROUP BY 1, 2
