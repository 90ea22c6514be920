WITH reports AS (
    SELECT request_id AS report_key, run_date - 1 AS cutoff, segment
    FROM report_requests
    WHERE segment IS NOT NULL AND run_date IS NOT NULL
),
report_facts AS (
    SELECT report_key, date, revenue, cost, datacost
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id) JOIN reports USING (segment)
),
-- include: report_figures.sql
SELECT * RENAME (
    report_key AS request_id,
    week_2017 AS week_ly,
    gross_revenue_2017 AS gross_revenue_ly,
    daily_avg_gross_revenue_2017 AS daily_avg_gross_revenue_ly,
    net_revenue_2017 AS net_revenue_ly,
    daily_avg_net_revenue_2017 AS daily_avg_net_revenue_ly,
    margin_percentage_2017 AS margin_percentage_ly,
    gross_percentage_period_over_period_growth_2017 AS gross_percentage_period_over_period_growth_ly,
    net_percentage_period_over_period_growth_2017 AS net_percentage_period_over_period_growth_ly
)
FROM report_rows
