WITH
-- include: standard_edition.sql
SELECT raw_week, week, gross_revenue, daily_avg_gross_revenue, net_revenue, daily_avg_net_revenue, margin_percentage,
       gross_percentage_period_over_period_growth, net_percentage_period_over_period_growth
FROM figures
WHERE year = 2017
