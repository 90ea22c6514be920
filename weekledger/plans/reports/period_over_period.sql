WITH
-- include: standard_edition.sql
SELECT year, raw_week, week,
       CAST(CAST(gross AS DECIMAL(22, 0)) * 0.01 AS DECIMAL(22, 2)) AS gross_revenue,
       CAST(CAST(net AS DECIMAL(22, 0)) * 0.01 AS DECIMAL(22, 2)) AS net_revenue,
       gross_percentage_period_over_period_growth, net_percentage_period_over_period_growth
FROM figures
