WITH
-- include: standard_edition.sql
SELECT year, raw_week, week, first_date, days, daily_avg_gross_revenue, daily_avg_net_revenue FROM figures
